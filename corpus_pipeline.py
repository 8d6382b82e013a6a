"""From raw documents to packed training sequences, in stages that can be run one by one.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame.  ``run`` writes every stage's result as Parquet to the
shared folder and reads it back for the next, so a lost executor repeats part of one stage at most.
Null and empty texts, repeated rows and empty tables pass through every stage as its operator defines.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.decontaminate import without_benchmark_passages
from ledgerlens.llm.jobs import tokenizer_file
from ledgerlens.llm.line_runs import without_repeated_lines
from ledgerlens.llm.near_duplicates import without_near_duplicates
from ledgerlens.llm.packing import packed_sequences
from ledgerlens.llm.quality import fit_quality, with_quality
from ledgerlens.llm.storage import stored


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def beside_other_columns(stage: Stage) -> Stage:
    """Run a stage on ids and texts alone and give back all other columns, whatever their names, as they were."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
        others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
        if not others:
            return stage(spark, docs, source_dir)
        rows = stage(spark, docs.select("doc_id", "text", F.struct(*others).alias("others")), source_dir)
        return rows.select(*(F.col(c) if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in docs.columns))

    return run


@beside_other_columns
def keep_good_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that are likelier bad than good, by a classifier fitted on the labelled ones."""
    model = fit_quality(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return with_quality(docs, model).where("quality_score >= 0.5").drop("quality_score")


@beside_other_columns
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Delete later copies of repeated lines; a document of which nothing is left goes."""
    rows = without_repeated_lines(docs)
    return rows.where((F.col("removed_lines") == 0) | F.rlike("text", F.lit(r"\S"))).drop("removed_lines")


@beside_other_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return without_near_duplicates(docs, width=5, percent=80)


@beside_other_columns
def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of benchmark items from the texts."""
    return without_benchmark_passages(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Lay the tokens of the remaining documents out in training sequences."""
    return packed_sequences(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir))
    return docs
