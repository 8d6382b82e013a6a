"""The corpus pipeline on a small folder of tables."""

import corpus_pipeline
from pyspark.sql import functions as F

HELPERS = ("quality_score", "removed_lines", "_spans", "_key", "_row", "_kept", "found_text", "found_words", "found_spans", "others", "with.dot", "text_key")


def test_stages_keep_columns_named_like_their_helpers(spark, small_dir, scratch):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(120)
    docs = docs.select("lang", "doc_id", *(F.concat(F.lit(c), F.col("doc_id").cast("string")).alias(c) for c in HELPERS), "text")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.dtypes == docs.dtypes, name
        rows = kept.collect()
        assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in HELPERS), name
