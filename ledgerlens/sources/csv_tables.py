"""Tables as CSV that reads back unchanged.

UTF-8, commas, a header line in every file, nulls as empty fields and empty text as ``""``.  Quotes are doubled, so backslashes are plain
text, and values with commas, quotes or line breaks are quoted.  Dates are ISO dates, and decimals are written in full, without exponents.

A file with line breaks in its values can only be read from start to end, by one task.  So a table is written to files of limited length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIALECT = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"', "nullValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: What ``""`` is read as first, since Spark's reader takes empty text for null otherwise.
EMPTY = "\0"
ROWS_PER_FILE = 200_000


def write_csv(table: DataFrame, path: str) -> None:
    """Write a table as a folder of CSV files, replacing an earlier one."""
    text = [F.col(f"`{f.name}`").cast("string").alias(f.name) for f in table.schema]
    table.select(*text).write.mode("overwrite").options(**DIALECT, emptyValue='""', maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read it back with the types it had; a value that doesn't fit its type is an error."""
    table = spark.read.options(**DIALECT, emptyValue=EMPTY, multiLine=True, mode="FAILFAST").schema(schema).csv(path)
    return table.select(*(F.when(F.col(f"`{f.name}`") == EMPTY, "").otherwise(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
                          for f in table.schema))
