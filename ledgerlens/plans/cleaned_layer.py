"""A stored cleaned layer that takes in one export after another and cleans only what is new.

Under the layer's root, ``processed/<table>/load=<n>`` holds what the n-th load added:

* sales, purchases and stock only grow: a load adds the lines that no earlier one had;
* ``product_rows`` grows in the same way, and ``dim_product`` is the last row of each company and item among them;
* receivables and payables are balances of one day, so each load replaces the one before.

Growing tables are bucketed by a 128-bit hash of the parsed line, time of day included.  A new export is dealt to the same buckets and looked up
there: stored lines are neither parsed nor shuffled again, and only their hashes are read.

A load counts once its row counts stand in ``changes``, which is written last, as one file.  One that was stopped before stays invisible; the next
has a number and files of its own.  Loads have names, and one that is finished is not taken in twice.
One process at a time may add to a layer.

Edge cases: an empty export adds nothing to growing tables and empties the balances; lines with nulls are lines like others.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.lines import line_hash
from ledgerlens.operators import clean
from ledgerlens.session import path_exists
from ledgerlens.sources.exports import EXPORTS

CHANGES = "export_name string, buckets int, table_name string, rows_before long, rows_added long, rows_removed long, rows_after long, load int"
CHANGE_COLUMNS = ("table_name", "rows_before", "rows_added", "rows_removed", "rows_after")

PRODUCT_ROWS = "product_rows"
HASH = "a", "b"

#: Tables that only grow: their export, its columns, and the step from parsed to stored lines.
GROWING = {
    "fact_sales": ("sales", clean.SALES_SPEC, clean.derive_sales),
    "fact_purchases": ("purchases", clean.PURCHASES_SPEC, clean.derive_purchases),
    "fact_inventory": ("inventory", clean.INVENTORY_SPEC, clean.derive_inventory),
    PRODUCT_ROWS: ("products", clean.PRODUCTS_SPEC, lambda rows: rows),
}
BALANCES = {"fact_ar": ("ar", clean.clean_receivables), "fact_ap": ("ap", clean.clean_payables)}
TABLES = ("fact_sales", "fact_purchases", "fact_inventory", "dim_product", *BALANCES)

THREADS = 4


def row_changes(before: DataFrame, after: DataFrame, ignored: tuple[str, ...] = ()) -> tuple[int, int]:
    """How many rows are only in ``after`` and only in ``before``, each copy by itself."""
    columns = [c for c in after.columns if c not in ignored]
    both = after.select(*columns, F.lit(1).alias("_copies")).unionByName(before.select(*columns, F.lit(-1).alias("_copies")))
    more = both.groupBy(*columns).agg(F.sum("_copies").alias("_more"))
    zero = F.lit(0).cast("long")
    return tuple(more.agg(*(F.coalesce(F.sum(F.greatest(x, zero)), zero) for x in (F.col("_more"), -F.col("_more")))).first())


class CleanedLayer:
    """The cleaned tables under ``root``.

    ``buckets`` says how many buckets a new layer deals its lines to, by default the session's number of shuffle partitions; it stays as it is
    from the first load on.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._new_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def changes(self) -> DataFrame:
        """What each finished load changed, one row per load and table."""
        path = f"{self.root}/changes"
        return self.spark.read.schema(CHANGES).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], CHANGES)

    def _finished(self) -> list[int]:
        return sorted(r[0] for r in self.changes().select("load").distinct().collect())

    def _path(self, table: str) -> str:
        return f"{self.root}/processed/{table}"

    def _new_lines(self, name: str, raw: DataFrame, buckets: int) -> DataFrame:
        """The distinct lines of an export as a growing table stores them, with their hashes.

        Lines are dealt to the table's buckets before copies are removed, so they are shuffled once, and that before columns are derived.
        """
        dataset, spec, derive = GROWING[name]
        hashes = line_hash([c for c, _ in spec])
        if name == PRODUCT_ROWS:
            return derive(clean.product_rows(raw).select("*", *hashes))
        parsed = clean.parse_export(raw, spec, EXPORTS[dataset].table).select("*", *hashes)
        return derive(parsed.repartition(buckets, *HASH).distinct())

    def _stored(self, name: str, loads: list[int]) -> DataFrame:
        """What the given loads stored of a table; a load without new lines has no files."""
        reader = self.spark.read
        if name in GROWING:
            headers = ", ".join(f"`{h}` {'long' if h == 'source_row' else 'string'}" for h in EXPORTS[GROWING[name][0]].required)
            shape = self._new_lines(name, self.spark.createDataFrame([], headers), 1)
            if not path_exists(self.spark, self._path(name)):
                return shape.withColumn("load", F.lit(0))
            reader = reader.schema(T.StructType([*shape.schema, T.StructField("load", T.IntegerType())]))
        return reader.parquet(self._path(name)).where(F.col("load").isin(loads))

    def table(self, name: str) -> DataFrame:
        """A cleaned table as it is after all finished loads."""
        loads = self._finished()
        return self._stored(name, loads if name in GROWING else loads[-1:]).drop("load", *HASH)

    def _add_new(self, name: str, raw: DataFrame, load: int, finished: list[int], buckets: int) -> None:
        """Store the lines of an export that no finished load had."""
        lines = self._new_lines(name, raw, buckets)
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in lines.schema)
        # The catalog entry only tells Spark about the buckets; the files belong to the layer and outlive it.
        table = f"cleaned_layer_{uuid.uuid4().hex}"
        location = self._path(name).replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"create table {table} ({fields}, load int) using parquet partitioned by (load) clustered by (a, b) into {buckets} buckets location '{location}'")
        try:
            if path_exists(self.spark, self._path(name)):
                self.spark.catalog.recoverPartitions(table)
            known = self.spark.table(table).where(F.col("load").isin(finished)).select(*HASH)
            new = lines.join(known, [*HASH], "left_anti").select(lines.columns)
            self.spark.sql(f"insert into {table} partition (load = {load}) select * from {{new}}", new=new)
        finally:
            self.spark.sql(f"drop table {table}")

    def _take_in(self, name: str, raw: dict[str, DataFrame], load: int, finished: list[int], buckets: int) -> tuple[int, int]:
        """Bring one table up to date; returns how many rows came and went."""
        if name in GROWING:
            self._add_new(name, raw[GROWING[name][0]], load, finished, buckets)
            return self._stored(name, [load]).count(), 0
        if name == "dim_product":
            self._add_new(PRODUCT_ROWS, raw["products"], load, finished, buckets)
            table = clean.latest_products(self._stored(PRODUCT_ROWS, [*finished, load]), "load")
        else:
            dataset, cleaner = BALANCES[name]
            table = cleaner(raw[dataset])
        table.write.parquet(f"{self._path(name)}/load={load}")
        after = self._stored(name, [load])
        before = self._stored(name, finished[-1:]) if finished else after.limit(0)
        return row_changes(before, after, ("source_row", "load"))

    def _start(self, finished: list[int]) -> int:
        """Reserve the next number that no load has used, finished or not."""
        load = max(finished, default=-1) + 1
        while path_exists(self.spark, f"{self.root}/started/{load}"):
            load += 1
        self.spark.range(1).write.parquet(f"{self.root}/started/{load}")
        return load

    def take_in(self, raw: dict[str, DataFrame], export_name: str) -> DataFrame:
        """Add one delivery of all six exports; returns its row counts per table, before and after.

        If a load of that name is finished, nothing is done and its counts are returned.
        """
        done = self.changes()
        if done.where(F.col("export_name") == export_name).isEmpty():
            finished = self._finished()
            last = {r.table_name: r for r in done.where(F.col("load").isin(finished[-1:])).collect()}
            buckets = last[TABLES[0]].buckets if last else self._new_buckets
            load = self._start(finished)
            with ThreadPoolExecutor(THREADS) as pool:
                found = list(pool.map(lambda t: self._take_in(t, raw, load, finished, buckets), TABLES))
            before = [last[t].rows_after if last else 0 for t in TABLES]
            rows = [(export_name, buckets, t, n, came, went, n + came - went) for t, n, (came, went) in zip(TABLES, before, found)]
            self.spark.createDataFrame(rows, CHANGES.removesuffix(", load int")).coalesce(1).write.parquet(f"{self.root}/changes/load={load}")
        return self.changes().where(F.col("export_name") == export_name).select(*CHANGE_COLUMNS)
