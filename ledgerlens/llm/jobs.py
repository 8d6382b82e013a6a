"""The training-data jobs over a folder of corpus tables: each takes ``(spark, source_dir)`` and returns a DataFrame.

Tokenizer files come from the folder that the environment variable ``TOKENIZER_DIR`` names, at a path that is the
same on every machine.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.decontaminate import benchmark_overlap
from ledgerlens.llm.lexical_search import best_documents
from ledgerlens.llm.line_runs import without_repeated_lines
from ledgerlens.llm.near_duplicates import near_duplicate_groups
from ledgerlens.llm.packing import packed_sequences
from ledgerlens.llm.personal_data import personal_data_spans
from ledgerlens.llm.quality import fit_quality, with_quality
from ledgerlens.llm.secret_scan import fit_secret_network, secret_spans
from ledgerlens.llm.source_divergence import source_divergence
from ledgerlens.llm.token_counts import token_counts
from ledgerlens.llm.top_inner_products import top_inner_products
from ledgerlens.llm.toxic_spans import fit_toxicity, with_toxicity
from ledgerlens.llm.url_rules import UNWANTED_HOST_WORDS, address_rule, host_word_rule, url_verdicts

#: Hosts and path prefixes with their verdict.
ADDRESS_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 4,096-token context."""
    return token_counts(_table(spark, source_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of near duplicates: word pairs, Jaccard similarity of 0.8 or more."""
    groups = near_duplicate_groups(_table(spark, source_dir, "documents"), width=2, percent=80)
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 vectors of highest inner product for every 20th vector id."""
    return top_inner_products(_table(spark, source_dir, "embeddings"), query_step=20, k=20, scale=64)


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page may be used, by its address."""
    rules = [address_rule(*r) for r in ADDRESS_RULES] + [host_word_rule(w) for w in UNWANTED_HOST_WORDS]
    return url_verdicts(_table(spark, source_dir, "pages"), rules)


def _held_out(parts: int = 3, part: int = 1, doc_id: str = "doc_id") -> Column:
    """One of so many parts of the ids, whose labels teach nothing and so measure the classifier."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is good text, by a classifier fitted on the labels of two thirds of the ids."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    model = fit_quality(documents, _table(spark, source_dir, "labels").where(~_held_out()))
    return with_quality(documents, model, score_column="score").select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and which items these are, with a checksum of their ids."""
    rows = benchmark_overlap(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return rows.withColumn("items_sha256", F.sha2(F.array_join("items", ",").cast("binary"), 256))


def _with_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.schema.get_field_index("ids")
        checksums = pa.array([zlib.crc32(x.values.to_numpy().astype("<u4")) for x in batch.column(at)], pa.int64())
        yield batch.set_column(at, "ids_crc32", checksums)


def document_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document's tokens lie in sequences of up to 2,048, next to similar documents, with a checksum of each piece's ids."""
    pieces = packed_sequences(_table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    shape = ", ".join("ids_crc32 long" if f.name == "ids" else f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.mapInArrow(_with_checksums, shape)


def document_line_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without later copies of repeated lines, and how many lines went."""
    return without_repeated_lines(_table(spark, source_dir, "documents").select("doc_id", "text"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds passwords, keys and other secrets."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    return secret_spans(documents, fit_secret_network(documents))


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds addresses, card and phone numbers and other personal data."""
    return personal_data_spans(_table(spark, source_dir, "documents"))


def document_source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each source's word use is from that of the others in its language, and its 50 most typical terms."""
    return source_divergence(_table(spark, source_dir, "documents"))


def benchmark_lexical_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item's words best."""
    return best_documents(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is toxic, and where, by a tagger fitted on the labels of three quarters of the ids."""
    documents, held_out = _table(spark, source_dir, "documents").select("doc_id", "text"), _held_out(4, 2)
    model = fit_toxicity(documents, _table(spark, source_dir, "labels").where(~held_out))
    rows = with_toxicity(documents, model, score_column="score")
    return rows.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "toxic_spans")
