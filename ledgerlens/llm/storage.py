"""Tables written to the cluster's shared folder, to cut lineage between the steps of one job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ledgerlens.session import checkpoint_root


def stored(frame: DataFrame) -> DataFrame:
    """Write a table once under ``spark.checkpoint.dir`` and return it as read back.

    Later steps start from the files, so losing an executor repeats no earlier step, and
    each step reads only the columns it uses.  The folder belongs to this run; clean
    the checkpoint folder as for any other Spark checkpoint.
    """
    spark = frame.sparkSession
    path = f"{checkpoint_root(spark)}/table-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
