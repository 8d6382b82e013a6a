"""Benchmark passages in training documents, found with one full-text index per shard of documents.

Words are runs of ASCII letters, digits and anything beyond ASCII, in lower case.  Every window of ten consecutive words of a
benchmark item is a phrase; an item of fewer words is one phrase.  Each shard (a few megabytes of documents) is indexed
over the words that phrases use: other words end a run, as no phrase crosses them, and runs
shorter than every phrase are left out.  All phrases are searched backwards at once, their occurrences are located, and
overlapping ones merge into spans.  There is no shuffle, so a passage that very many documents share costs no more than another.

The benchmark is shipped in blocks of bounded size.  A larger one takes further passes over the text, whose results are written to the
shared folder in between, so the driver holds one block at a time.

Edge cases: null and empty texts have no words; items without words have no phrase; an item without an id marks
words but isn't counted or listed; repeated items count once by id; repeated documents are each reported.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.fm_index import FMIndex
from ledgerlens.llm.storage import stored
from ledgerlens.llm.words import PUNCTUATION, small_slices, utf8, word_hashes

BLOCK_CHARACTERS = 8 << 20
SHARD_BYTES = 8 << 20
FOUND = "found_spans", "found_items", "found_words"


class Phrases:
    """Distinct windows over a block of benchmark items, as numbers of their words."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        raw, rows = utf8(pa.array([x for _, x in items], pa.large_string()))
        hashes, begins, _ = word_hashes(raw, rows, PUNCTUATION)
        self.words = np.unique(hashes)
        numbers, at = np.searchsorted(self.words, hashes) + 1, np.searchsorted(begins, rows)
        owners: dict[tuple[int, ...], set[str | None]] = defaultdict(set)
        for (item, _), low, high in zip(items, at[:-1], at[1:]):
            for k in range(low, max(low + 1, high - window + 1) if high > low else low):
                owners[tuple(numbers[k : min(k + window, high)].tolist())].add(item)
        self.owners = [[x for x in own if x is not None] for own in owners.values()]
        self.lengths = np.array([len(x) for x in owners], np.int64)
        self.table = np.zeros((len(owners), window), np.int64)
        for row, phrase in zip(self.table, owners):
            row[window - len(phrase) :] = phrase

    def occurrences(self, hashes: np.ndarray, first_of_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, first word) of every occurrence among the words of a shard."""
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.table) or not len(hashes):
            return nothing
        number = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[number] == hashes
        begins = known & np.concatenate([[True], ~known[:-1]])
        begins[first_of_text] = known[first_of_text]
        words = np.flatnonzero(known)
        run = np.cumsum(begins[words])
        words = words[(np.bincount(run) >= self.lengths.min())[run]]
        if not len(words):
            return nothing
        gaps = begins[words]
        at = np.arange(len(words)) + np.cumsum(gaps) - 1
        symbols = np.zeros(at[-1] + 2, np.int64)
        symbols[at] = number[words] + 1
        index = FMIndex(symbols)
        low, high = index.search(self.table)
        count = high - low
        phrase = np.repeat(np.arange(len(count)), count)
        places = index.locate(np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count))
        back = np.zeros(len(symbols), np.int64)
        back[at] = words
        return phrase, back[places]


def _lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), pa.array(values, kind))


def _finder(phrases: Phrases) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "found_text", SHARD_BYTES):
            raw, rows = utf8(batch.column("found_text"))
            hashes, begins, _ = word_hashes(raw, rows, PUNCTUATION)
            first = np.searchsorted(begins, rows)
            phrase, place = phrases.occurrences(hashes, first[:-1][first[:-1] < first[1:]])
            depth = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(depth, place, 1)
            np.add.at(depth, place + phrases.lengths[phrase], -1)
            items: list[set[str]] = [set(x or ()) for x in batch.column("found_items").to_pylist()]
            for i, spans in enumerate(batch.column("found_spans").to_pylist()):
                for low, high in zip((spans or ())[::2], (spans or ())[1::2]):
                    depth[first[i] + low] += 1
                    depth[first[i] + high] -= 1
            hit = np.cumsum(depth)[:-1] > 0
            text = np.repeat(np.arange(len(rows) - 1), np.diff(first))
            for t, p in np.unique(np.stack([text[place], phrase], 1), axis=0).tolist():
                items[t].update(phrases.owners[p])
            new = np.concatenate([[True], text[1:] != text[:-1]]) if len(text) else np.zeros(0, bool)
            begin = np.flatnonzero(hit & (new | ~np.concatenate([[False], hit[:-1]])[: len(hit)]))
            end = np.flatnonzero(hit & np.concatenate([(new | ~hit)[1:], [True]])[: len(hit)]) + 1
            spans = np.stack([begin - first[text[begin]], end - first[text[begin]]], 1).ravel()
            found = [_lists(spans, 2 * np.bincount(text[begin], minlength=len(items)), pa.int64()),
                     pa.array([sorted(x) for x in items], pa.list_(pa.string())), pa.array(np.diff(first), pa.int64())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in batch.schema.names if c not in FOUND), *found],
                                             [*(c for c in batch.schema.names if c not in FOUND), *FOUND])

    return run


def _blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[list[tuple[str | None, str | None]]]:
    block, size = [], 0
    for item, text in benchmark.select(F.col(id_column).cast("string"), text_column).toLocalIterator():
        block.append((item, text))
        size += len(text or "")
        if size >= BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
    yield block


def _found(documents: DataFrame, benchmark: DataFrame, window: int, text_column: str, item_column: str, item_text_column: str) -> DataFrame:
    rows = documents.withColumns({"found_text": F.col(text_column), "found_spans": F.lit(None).cast("array<long>"),
                                  "found_items": F.lit(None).cast("array<string>"), "found_words": F.lit(None).cast("long")})
    for number, block in enumerate(_blocks(benchmark, item_column, item_text_column)):
        if number:
            rows = stored(rows)  # lets go of the block before
        rows = rows.mapInArrow(_finder(Phrases(block, window)), rows.schema)
    return rows


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = 10, id_column: str = "doc_id", text_column: str = "text",
                      item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` (words inside benchmark windows), ``n_items``, ``contaminated``, ``items`` (the ids of items found) and ``spans`` (word ranges, flat)."""
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    found = _found(texts, benchmark, window, "text", item_column, item_text_column)
    length = F.aggregate(F.transform("found_spans", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0).cast("long"), lambda a, x: a + x)
    return (found.withColumn("n_hit", length)
            .select("doc_id", F.col("found_words").alias("n_words"), "n_hit", F.size("found_items").cast("long").alias("n_items"),
                    (F.col("n_hit") > 0).alias("contaminated"), F.array_sort("found_items").alias("items"), F.col("found_spans").alias("spans")))


def _cut(name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "found_text"):
            raw, rows = utf8(batch.column("found_text"))
            _, begins, ends = word_hashes(raw, rows, PUNCTUATION)
            first = np.searchsorted(begins, rows)
            texts = batch.column(name).to_pylist()
            for i, spans in enumerate(batch.column("found_spans").to_pylist()):
                if spans:
                    edges = [rows[i], *(x for low, high in zip(spans[::2], spans[1::2]) for x in (begins[first[i] + low], ends[first[i] + high - 1])), rows[i + 1]]
                    texts[i] = b"".join(raw[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])).decode()
            names = [c for c in batch.schema.names if c not in (*FOUND, "found_text")]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == name else batch.column(c) for c in names], names)

    return run


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10, text_column: str = "text") -> DataFrame:
    """The documents with every benchmark passage cut from their text; other columns, and documents without one, are unchanged."""
    return _found(documents, benchmark, window, text_column, "item_id", "text").mapInArrow(_cut(text_column), documents.schema)
