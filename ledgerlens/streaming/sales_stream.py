"""Keep the monthly sales summary current while sales lines arrive as a stream.

Sales export files are read with Structured Streaming, as many files per micro-batch as fit its size.  The state holds what can be merged:

* ``keys``: a 128-bit hash of every line counted so far, by month, so that a copy is known however late it comes;
* ``sums``: what each batch added to the sums of a company's month;
* ``names``: the customers and product lines that each batch saw in a company's month;
* ``files``: each file that was read, with its size and time of change.

A micro-batch drops its lines that are copies, which takes the hashes of only the months it touches, and adds its own sums and names.  No
month is computed anew, however late a line comes.  The summary merges sums and names when it is asked for.

Every batch writes to folders of its own number.  One that is repeated after a failure replaces them, so with the stream's checkpoint no
line is counted twice or lost.  A file that was replaced after it was read can't be taken back out of the sums: the state is then built anew
from all files, beside the old one.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.lines import line_hash
from ledgerlens.operators.clean import SALES_SPEC, derive_sales, parse_export
from ledgerlens.operators.sales import SUM4, SUM8, asc, dsum, sales_ratios
from ledgerlens.session import checkpoint_root, path_exists
from ledgerlens.sources.exports import as_text

# Version of the state's layout; a release that changes parsing or the layout
# bumps it so it does not resume from state written by older code.
STATE_VERSION = "v2"

#: How much a micro-batch reads.  Each batch looks its lines up among those of all earlier ones, so a backlog should take few.
BYTES_PER_BATCH = 1 << 30

LINE_COLUMNS = [name for name, _ in SALES_SPEC]
MEASURES = ("quantity", "total_usd", "total_idr", "cogs_idr", "gross_profit_idr")
SUMMARY_COLUMNS = [
    "company", "month", "quantity_sold", "revenue_usd", "revenue_idr", "cogs_idr", "gross_profit_idr",
    "customer_count", "product_line_count", "invoice_line_count", "avg_selling_price_idr", "gross_margin_pct",
]

KEYS = "month date, a long, b long, batch long"
SUMS = f"company string, month date, quantity {SUM4}, total_usd {SUM4}, total_idr {SUM4}, cogs_idr {SUM8}, gross_profit_idr {SUM8}, lines long, batch long"
NAMES = "company string, month date, cust_name string, product_line string, batch long"
FILES = "file_path string, file_size long, file_modification_time timestamp, batch long"
FILE_COLUMNS = ("file_path", "file_size", "file_modification_time")


class ReplacedFileError(RuntimeError):
    """A file was replaced after it was read, and others are gone that a new start would need."""


class SalesSummaryStream:
    """State folders and the micro-batch function of one streaming summary."""

    def __init__(self, spark: SparkSession, state_root: str):
        self.spark = spark
        self.root = state_root.rstrip("/")
        self.checkpoint = f"{self.root}/checkpoint"

    def stored(self, table: str, schema: str) -> DataFrame:
        """A table of the state; empty before its first batch, or if the first write was interrupted."""
        path = f"{self.root}/{table}"
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def _add(self, rows: DataFrame, table: str, batch_id: int, *partitions: str) -> None:
        rows.write.mode("overwrite").partitionBy(*partitions).parquet(f"{self.root}/{table}/batch={batch_id}")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        if "_metadata_file" in batch.columns:
            self._add(batch.select("_metadata_file.*").distinct(), "files", batch_id)
            batch = batch.drop("_metadata_file")
        lines = parse_export(as_text(batch), SALES_SPEC, "sales_hist").distinct()
        new = derive_sales(lines.select("*", *line_hash(LINE_COLUMNS))).where(F.col("month").isNotNull())
        # Kept, as the months are needed before the look-up of known lines, and parsing is most of the work.
        new = new.select("company", "month", "cust_name", "product_line", *MEASURES, "a", "b").persist()
        fresh = new
        try:
            # The batch's months are few, bounded by the date span.
            months = [r[0] for r in new.select("month").distinct().collect()]
            if not months:
                return
            known = self.stored("keys", KEYS).where(F.col("month").isin(months) & (F.col("batch") < batch_id)).select("month", "a", "b")
            fresh = new.join(known, ["month", "a", "b"], "left_anti").persist()
            group = fresh.groupBy("company", "month")
            self._add(group.agg(*(F.sum(c).alias(c) for c in MEASURES), F.count("*").alias("lines")), "sums", batch_id)
            self._add(fresh.select("company", "month", "cust_name", "product_line").distinct(), "names", batch_id)
            # Last, so that a batch whose sums are missing is never taken for known.
            self._add(fresh.select("month", "a", "b").repartition("month"), "keys", batch_id, "month")
        finally:
            fresh.unpersist()
            new.unpersist()

    def result(self) -> DataFrame:
        """The current summary, merged from what all batches added."""
        parts = self.stored("sums", SUMS).unionByName(self.stored("names", NAMES), allowMissingColumns=True)
        summary = parts.groupBy("company", "month").agg(
            dsum("quantity").alias("quantity_sold"), dsum("total_usd").alias("revenue_usd"), dsum("total_idr").alias("revenue_idr"),
            dsum("cogs_idr", SUM8).alias("cogs_idr"), dsum("gross_profit_idr", SUM8).alias("gross_profit_idr"),
            F.count_distinct("cust_name").alias("customer_count"), F.count_distinct("product_line").alias("product_line_count"), F.sum("lines").alias("invoice_line_count"))
        return summary.where("invoice_line_count > 0").withColumns(sales_ratios()).select(*SUMMARY_COLUMNS).orderBy(*asc("company", "month"))


def _current_state(spark: SparkSession, source_glob: str, state_root: str) -> SalesSummaryStream:
    """The newest state whose files are all as they were when they were read, or a new one."""
    number = 0
    while path_exists(spark, f"{state_root}/{number + 1}"):
        number += 1
    stream = SalesSummaryStream(spark, f"{state_root}/{number}")
    read = stream.stored("files", FILES).select(*FILE_COLUMNS).distinct()
    present = spark.read.format("binaryFile").load(source_glob).select("_metadata.*").select("file_path", *(F.col(c).alias(f"_{c}") for c in FILE_COLUMNS[1:]))
    both = read.join(present, "file_path", "left").withColumn("same", F.expr("_file_size = file_size and _file_modification_time = file_modification_time"))
    changed, gone = both.agg(F.count_if(~F.col("same")), F.count_if(F.col("same").isNull())).first()
    if not changed:
        return stream
    if gone:
        raise ReplacedFileError(f"{changed} sales files were replaced after they were read; {gone} others that their lines were summed with are gone from {source_glob}")
    return SalesSummaryStream(spark, f"{state_root}/{number + 1}")


def run_sales_stream(spark: SparkSession, source_glob: str, state_root: str, fmt: str = "parquet",
                     files_per_batch: int | None = None) -> DataFrame:
    """Process every sales file available under ``source_glob`` and return the current summary.

    Runs with an ``availableNow`` trigger, so it stops once caught up; calling it again later processes only files that arrived since, from
    the checkpoint.  Files may go once they are read, unless another one is replaced.  A micro-batch takes files up to ``BYTES_PER_BATCH``, or
    ``files_per_batch`` of them.
    """
    stream = _current_state(spark, source_glob, state_root.rstrip("/"))
    schema = spark.read.format(fmt).load(source_glob).schema
    reader = spark.readStream.schema(schema).format(fmt).options(**{"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BYTES_PER_BATCH})
    if fmt == "csv":
        reader = reader.option("header", True)
    query = (
        reader.load(source_glob).select("*", F.struct(*(f"_metadata.{c}" for c in FILE_COLUMNS)).alias("_metadata_file")).writeStream
        .foreachBatch(stream.process_batch)
        .option("checkpointLocation", stream.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stream.result()


def sales_stream_monthly_summary(spark: SparkSession, source_dir: str, state_root: str | None = None) -> DataFrame:
    """Stream the sales exports of ``source_dir`` into the monthly summary, resuming where the last call stopped."""
    source = f"{source_dir.rstrip('/')}/sales_hist*.parquet"
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return run_sales_stream(spark, source, state_root or f"{checkpoint_root(spark)}/ledgerlens-stream/sales_monthly_summary/{STATE_VERSION}/{tag}")
