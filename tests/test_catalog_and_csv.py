"""Staging tables in the catalog, and tables published as CSV."""

import datetime
import os
from decimal import Decimal

import duckdb
from oracle import row_key
from pyspark.sql import functions as F

from ledgerlens.operators import clean
from ledgerlens.plans import batch
from ledgerlens.sources.csv_tables import read_csv, write_csv
from ledgerlens.sources.exports import EXPORTS, read_export
from ledgerlens.sources.staging import STAGING_TABLES, read_staging_table


def rows_of(df):
    return sorted((row_key(r, 17) for r in df.collect()), key=repr)


def test_csv_reads_back_unchanged(spark, scratch):
    rows = [
        ('say "hi", then go', "back\\slash", Decimal("0.0000"), 0.1 + 0.2, datetime.date(2024, 2, 29), True),
        ("two\nlines\r\nand\ra half", ' padded\t"', Decimal("-12345678901234.5678"), 1e-300, None, False),
        ("", None, None, None, datetime.date(1, 1, 1), None), (None, "é漢🙂", Decimal("1"), -0.0, None, None), (None, None, None, None, None, None),
        ("\\", '\\"', None, 5e300, None, None), ("\\", '\\"', None, 5e300, None, None),
    ]
    table = spark.createDataFrame(rows, "a string, `b c` string, d decimal(18,4), e double, f date, g boolean").repartition(3)
    path = os.path.join(scratch, "table.csv")
    for _ in range(2):  # a rerun replaces the files
        write_csv(table, path)
        assert sorted(map(tuple, read_csv(spark, path, table.schema).collect()), key=repr) == sorted(rows, key=repr)
    write_csv(table.limit(0), path)
    assert read_csv(spark, path, table.schema).count() == 0
    headers = [open(os.path.join(path, f), encoding="utf8").readline() for f in os.listdir(path) if f.endswith(".csv")]
    assert headers and set(headers) == {"a,b c,d,e,f,g\n"}


def test_csv_files_stay_short_enough_for_one_task(spark, scratch):
    path = os.path.join(scratch, "long.csv")
    write_csv(spark.range(0, 450_000, numPartitions=1), path)
    assert read_csv(spark, path, "id long").groupBy(F.input_file_name()).count().agg(F.max("count"), F.sum("count")).first() == (200_000, 450_000)


def test_published_csv_tables_hold_their_queries_rows(spark, small_dir, scratch):
    columns = batch.export_layers_csv(spark, small_dir, scratch).collect()
    tables = {(r.layer, r.table_name) for r in columns}
    assert len(tables) == 21 and sorted(os.listdir(scratch)) == ["processed", "tables"]
    sales = clean.clean_sales(read_export(spark, small_dir, "sales"))
    own = sorted((r for r in columns if r.table_name == "fact_sales"), key=lambda r: r.position)
    assert [(r.column_name, r.column_type) for r in own] == sales.dtypes and {r.row_count for r in own} == {sales.count()}
    schema = ", ".join(f"{r.column_name} {r.column_type}" for r in own)
    assert rows_of(read_csv(spark, f"{scratch}/processed/fact_sales.csv", schema)) == rows_of(sales)
    # Another reader finds the same text.
    other = duckdb.sql(f"""select count(*), count(distinct cust_name) from read_csv('{scratch}/processed/fact_sales.csv/*.csv', all_varchar=true, header=true, quote='"', escape='"')""").fetchall()[0]
    assert other == (sales.count(), sales.select("cust_name").where("cust_name is not null").distinct().count())


def test_staging_tables_clean_like_their_exports(spark, odd_dir, scratch):
    spark.sql("create database if not exists staging_test")
    for _ in range(2):  # a rerun replaces the tables
        got = {r.staging_table: r for r in batch.staging_tables(spark, odd_dir, "staging_test", scratch).collect()}
        for _, dataset, cleaner in clean.CLEANED_TABLES:
            raw = read_export(spark, odd_dir, dataset)
            name = STAGING_TABLES[dataset]
            assert (got[name].source_table, got[name].row_count) == (EXPORTS[dataset].table, raw.count())
            want = rows_of(cleaner(raw))
            assert got[name].cleaned_count == len(want)
            assert rows_of(cleaner(read_staging_table(spark, f"staging_test.{name}", dataset))) == want
    assert dict(spark.table("staging_test.staging_sales").dtypes)["inv_date"] == "timestamp_ntz"
