"""Header report for the raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.functions.headers import header_mapping
from ledgerlens.sources.exports import EXPORTS

HEADER_SCHEMA = T.StructType([
    T.StructField("source_table", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("raw_header", T.StringType()),
    T.StructField("column_name", T.StringType()),
])


def header_report(spark: SparkSession, raw: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each export: its position, raw header and normalized name.

    Only schemas are read, so this is metadata of a few dozen rows; it fails when
    two headers of one table normalize to the same name.
    """
    rows = []
    for name, spec in EXPORTS.items():
        for pos, (rawh, col) in enumerate(header_mapping(raw[name].columns, spec.table), start=1):
            rows.append((spec.table, pos, rawh, col))
    return spark.createDataFrame(rows, HEADER_SCHEMA)
