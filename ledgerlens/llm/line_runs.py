"""Runs of lines that repeat within or across documents: the first copy stays, later ones are deleted.

The documents are one long sequence of line numbers.  Its suffixes are put in order by prefix doubling: they are ranked by
their first line, then by two, four and so on, each time by sorting the pairs of ranks of the halves.  Only lines and pairs that occur more than once
go on, since no other can be part of a repeat.

Suffixes with a common prefix are neighbours in that order and form an interval.  A run counts from ``least_words`` words on: by default
one repeated line of three words is enough, and only lines of one or two words (brackets, list marks, "Yes.") need a repeated neighbour to go.  So each
line needs two intervals: of the shortest prefix with that many words that begins with the line, and of the one that ends with it.  Together these cover
exactly the lines of all maximal repeated runs of that length, and all members of an interval but the first are later copies.

Edge cases: null and empty texts are unchanged; blank lines belong to no run, and go if the line before them goes; lines are
compared without white space at their ends; rows that repeat an id and a text count as one document and lose the same lines;
documents are ordered by id (null first), then by a hash of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.llm.words import small_slices

DOCUMENT = "doc_id", "text_key"


def _lines(least_words: int):
    names = [*DOCUMENT, "line", "name_1", "name_2", "ahead", "behind"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text"):
            owner, number, names_of, ahead, behind = [], [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                lines = [x for x in map(str.strip, (text or "").split("\n")) if x]
                if not lines:
                    continue
                words = np.concatenate([[0], np.cumsum([len(x.split()) for x in lines])])
                at = np.arange(len(lines))
                last = np.searchsorted(words, words[:-1] + least_words)  # the prefix that begins with a line ends before this one
                first = np.searchsorted(words, words[1:] - least_words, "right") - 1
                owner.append(np.full(len(lines), i))
                number.append(at)
                names_of.append(np.frombuffer(b"".join(blake2b(x.encode(), digest_size=16).digest() for x in lines), np.int64).reshape(-1, 2))
                ahead.append(np.where(last <= len(lines), last - at, 0))
                behind.append(np.where(first >= 0, at + 1 - first, 0))
            if owner:
                rows, keys = pa.array(np.concatenate(owner)), np.concatenate(names_of)
                yield pa.RecordBatch.from_arrays([*(batch.column(c).take(rows) for c in DOCUMENT), pa.array(np.concatenate(number)), pa.array(keys[:, 0].copy()), pa.array(keys[:, 1].copy()),
                                                  *(pa.array(np.concatenate(x)) for x in (ahead, behind))], names)

    return run


def _ranked(rows: DataFrame, by: list[str], rank: str) -> DataFrame:
    """Add the rank of each row's ``by`` values among all that occur more than once; null for the others."""
    order = rows.where(" and ".join(f"{c} is not null" for c in by)).groupBy(*by).count().where("count > 1").drop("count").orderBy(*by)
    # Numbers of rows in a sorted table rise with the order; written down, they stay the same for every reader.
    return rows.join(stored(order.withColumn(rank, F.monotonically_increasing_id())), by, "left")


def later_copies(documents: DataFrame, least_words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(``doc_id``, ``text_key``, ``start``, ``lines``) of repeated lines after their first copy; ``start`` counts the lines that aren't blank."""
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_key"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    lines = texts.mapInArrow(_lines(least_words), f"doc_id {kind}, text_key long, line long, name_1 long, name_2 long, ahead long, behind long")
    rows = _ranked(stored(lines), ["name_1", "name_2"], "rank_0").where("rank_0 is not null").drop("name_1", "name_2").dropDuplicates([*DOCUMENT, "line"])
    levels = max(1, least_words.bit_length())
    for k in range(1, levels):
        later = Window.partitionBy(*DOCUMENT).orderBy("line").rangeBetween(1 << (k - 1), 1 << (k - 1))
        rows = _ranked(stored(rows.withColumn("next", F.max(f"rank_{k - 1}").over(later))), [f"rank_{k - 1}", "next"], f"rank_{k}").drop("next")
    rows = stored(rows.select(*DOCUMENT, "line", "ahead", "behind", F.array(*(f"rank_{k}" for k in range(levels))).alias("ranks")))

    prefixes = rows.select(*DOCUMENT, F.explode(F.array(
        F.struct(F.col("line").alias("start"), F.col("ahead").alias("lines")),
        F.struct((F.col("line") - F.col("behind") + 1).alias("start"), F.col("behind").alias("lines")))).alias("p")).select(*DOCUMENT, "p.*").where("lines > 0").distinct()
    prefixes = prefixes.withColumn("level", F.length(F.bin("lines")) - 1)

    def half(frame: DataFrame, place: Column, name: str) -> DataFrame:
        """Add the rank of the half of a prefix that begins at ``place``."""
        of = rows.select(*(F.col(c).alias(f"_{c}") for c in DOCUMENT), F.col("line").alias("_line"), "ranks")
        same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_key") == F.col("_text_key")) & (place == F.col("_line"))
        return frame.join(of, same).withColumn(name, F.get("ranks", F.col("level"))).drop("_doc_id", "_text_key", "_line", "ranks").where(f"{name} is not null")

    prefixes = half(prefixes, F.col("start"), "left")
    prefixes = stored(half(prefixes, F.col("start") + F.col("lines") - F.pow(F.lit(2), F.col("level")).cast("long"), "right"))
    place = F.struct(*DOCUMENT, "start")
    interval = ["lines", "left", "right"]
    # Written down, so that adaptive execution can split the interval of a very common line: it doesn't beside an aggregation.
    firsts = stored(prefixes.groupBy(*interval).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return prefixes.join(firsts, interval).where(~place.eqNullSafe(F.col("first"))).select(*DOCUMENT, "start", "lines")


def _deleter(text_column: str, count_column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, text_column):
            texts, removed = batch.column(text_column).to_pylist(), []
            for i, spans in enumerate(batch.column("_spans").to_pylist()):
                gone = 0
                if spans:
                    lines = texts[i].split("\n")
                    depth = np.zeros(len(lines) + 1, int)
                    for s in spans:
                        depth[s["start"]] += 1
                        depth[s["start"] + s["lines"]] -= 1
                    full = np.cumsum([bool(x.strip()) for x in lines]) - 1
                    cut = (np.cumsum(depth)[np.maximum(full, 0)] > 0) & (full >= 0)
                    texts[i] = "\n".join(x for x, c in zip(lines, cut) if not c)
                    gone = int(cut.sum())
                removed.append(gone)
            names = [c for c in batch.schema.names if c not in ("_spans", text_column, count_column)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(texts, pa.string()), pa.array(removed, pa.int64())], [*names, text_column, count_column])

    return run


def without_repeated_lines(documents: DataFrame, least_words: int = 3, id_column: str = "doc_id", text_column: str = "text", count_column: str = "removed_lines") -> DataFrame:
    """The documents with later copies of repeated line runs deleted from the text, and how many lines that were."""
    spans = later_copies(documents, least_words, id_column, text_column).groupBy(*DOCUMENT).agg(F.collect_list(F.struct("start", "lines")).alias("_spans"))
    spans = spans.withColumnsRenamed({c: f"_{c}" for c in DOCUMENT})
    rows = documents.withColumn("_key", F.xxhash64(text_column)).join(spans, F.col(id_column).eqNullSafe(F.col("_doc_id")) & (F.col("_key") == F.col("_text_key")), "left").drop("_key", "_doc_id", "_text_key")
    out = rows.drop("_spans").withColumn(count_column, F.lit(None).cast("long"))
    shape = out.select(*(c for c in out.columns if c not in (text_column, count_column)), text_column, count_column)
    return rows.mapInArrow(_deleter(text_column, count_column), shape.schema).select(out.columns)
