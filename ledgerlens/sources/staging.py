"""Exports as staging tables of the catalog, for SQL that reads tables instead of files.

A staging table holds every line of its export, copies included, under normalized column names.  Dates are parsed, with their time of day;
everything else stays as text, so cleaning a staging table gives the same lines as cleaning the export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.headers import column_name, standardize_columns
from ledgerlens.functions.parsing import datetime_from_clean
from ledgerlens.functions.text import clean_text
from ledgerlens.sources.exports import EXPORTS, MissingColumnError, as_text

#: The staging table of each export.
STAGING_TABLES = {
    "sales": "staging_sales", "purchases": "staging_purchases", "inventory": "staging_inventory",
    "products": "staging_master_product", "ar": "staging_ar_aging", "ap": "staging_ap_aging",
}


def staged(export: DataFrame, dates: set[str]) -> DataFrame:
    """An export as its staging table holds it; ``dates`` are the columns to parse."""
    named = standardize_columns(export)
    # Cleaned in a step of their own, so that the date rule refers to a plain column.
    cleaned = named.withColumns({c: clean_text(c) for c in named.columns if c in dates})
    return cleaned.withColumns({c: datetime_from_clean(c) for c in named.columns if c in dates})


def write_staging_table(table: DataFrame, name: str, location: str) -> None:
    """Store a table in the catalog with its files under ``location``, replacing an earlier one."""
    table.write.mode("overwrite").format("parquet").option("path", f"{location}/{name.split('.')[-1]}").saveAsTable(name)


def read_staging_table(spark: SparkSession, name: str, dataset: str) -> DataFrame:
    """A staging table as the cleaning of its export takes it."""
    table = spark.read.table(name)
    missing = [c for c in map(column_name, EXPORTS[dataset].required) if c not in table.columns]
    if missing:
        raise MissingColumnError(f"staging table {name!r} lacks required columns {missing}")
    return as_text(table)
