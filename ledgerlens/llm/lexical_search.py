"""The best documents for each of many word queries, with sums that queries share computed once.

Queries that share words share work.  Words of the same queries form one node; then the pair of neighbouring nodes that most queries have in
common becomes a node of its own, again and again, until no two queries share a pair.  The nodes form a graph: the score that a
document collects from a node is the sum of two smaller ones.  For a block of documents, each node is summed once, however many queries
lead through it, and a query adds up the few nodes that it is left with.

A first pass counts in how many documents each word occurs.  In the second, each task scores its documents and keeps only those that may
be among a query's best.  Queries are compiled in blocks of bounded size, one after another.  All scores are whole numbers.

Edge cases: null and empty texts have no words, match nothing and don't count as documents; queries of one id, repeated rows among them,
are one query with the words of all; a query without known words has no rows; repeated documents are ranked each by itself, ties by id, nulls last.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.llm.terms import LETTERS_AND_DIGITS, terms, utf8_text
from ledgerlens.llm.words import small_slices

#: Words of all queries of one block, about.
BLOCK_WORDS = 1 << 17
#: Words that a task counts before it passes them on.
HELD_TERMS = 1 << 18
#: Sums that a task holds at a time: nodes times documents.
HELD_SUMS = 1 << 22
#: The share of a word's occurrences in its score, the score's unit, and how far the document's length counts (in percent).
SATURATION, UNIT, LENGTH_SHARE = 20, 1_000_000_000, 50


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each word occurs; the row without a word has the documents with any, and all their words."""
    spread: Counter = Counter()
    documents = length = 0

    def counted() -> pa.RecordBatch:
        columns = [pa.array([*spread, None], pa.binary()).cast(pa.string()), pa.array([*spread.values(), documents], pa.int64()), pa.array([0] * len(spread) + [length], pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["word", "documents", "length"])

    for batch in small_slices(batches, "text"):
        for text in batch.column("text").to_pylist():
            own = terms(text, LETTERS_AND_DIGITS)
            spread.update(set(own))
            documents, length = documents + bool(own), length + len(own)
        if len(spread) >= HELD_TERMS:
            yield counted()
            spread.clear()
            documents = length = 0
    yield counted()


def _query_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_slices(batches, "text"):
        words = [list(set(terms(x, LETTERS_AND_DIGITS))) for x in batch.column("text").to_pylist()]
        rows = pa.array(np.repeat(np.arange(len(words)), [len(x) for x in words]))
        yield pa.RecordBatch.from_arrays([batch.column("item_id").take(rows), pa.array([w for x in words for w in x], pa.binary()).cast(pa.string())], ["item_id", "word"])


class SharedSums:
    """Queries as sums over a graph of nodes.

    Node ``i`` below ``len(words)`` is the word ``i``.  Every entry of ``steps`` has two arrays, whose sums element by element are the next
    nodes.  A query is the sum of its ``nodes``.
    """

    def __init__(self, queries: list[set[bytes]]):
        users = defaultdict(list)
        for q, words in enumerate(queries):
            for word in words:
                users[word].append(q)
        alike = defaultdict(list)
        for word in sorted(users):
            alike[tuple(users[word])].append(word)
        self.words, self.steps = [w for own in alike.values() for w in own], []
        # Words of the same queries are added up pairwise, all classes side by side.
        classes, at = [], 0
        for own in alike.values():
            classes.append(list(range(at, at + len(own))))
            at += len(own)
        while any(len(x) > 1 for x in classes):
            left, right, following = [], [], []
            for own in classes:
                pairs = len(own) // 2
                left += own[0 : 2 * pairs : 2]
                right += own[1 : 2 * pairs : 2]
                following.append([*range(at, at + pairs), *own[2 * pairs :]])
                at += pairs
            self._step(left, right)
            classes = following
        # Nodes that many queries share come first, so that common pairs are neighbours.
        own_nodes = [[] for _ in queries]
        for (node,), using in sorted(zip(classes, alike), key=lambda x: (-len(x[1]), x[1])):
            for q in using:
                own_nodes[q].append(node)
        while True:
            together = Counter(pair for nodes in own_nodes for pair in zip(nodes, nodes[1:]))
            taken, joined = set(), {}
            for pair, n in together.most_common():
                if n < 2:
                    break
                if taken.isdisjoint(pair):
                    taken.update(pair)
                    joined[pair] = at + len(joined)
            if not joined:
                break
            self._step(*zip(*joined))
            at += len(joined)
            own_nodes = [self._rewritten(nodes, joined) for nodes in own_nodes]
        self.size = at
        self.nodes = own_nodes

    def _step(self, left: list[int], right: list[int]) -> None:
        self.steps.append((np.array(left), np.array(right)))

    @staticmethod
    def _rewritten(nodes: list[int], joined: dict[tuple[int, int], int]) -> list[int]:
        out, k = [], 0
        while k < len(nodes):
            node = joined.get(tuple(nodes[k : k + 2]))
            out.append(nodes[k] if node is None else node)
            k += 1 if node is None else 2
        return out

    def sums(self, values: np.ndarray) -> np.ndarray:
        """For each query (row), the sums of its words' values in each column."""
        sums = np.empty((self.size, values.shape[1]), np.int64)
        at = len(values)
        sums[:at] = values
        for left, right in self.steps:
            np.add(sums[left], sums[right], out=sums[at : at + len(left)])
            at += len(left)
        return np.stack([sums[nodes].sum(0) for nodes in self.nodes])


def _possible_best(queries: SharedSums, item_ids: pa.Array, weights: np.ndarray, documents: int, length: int, k: int):
    """Yields every document of a task that may be among a query's ``k`` best."""
    number = {word: i for i, word in enumerate(queries.words)}
    columns = max(1, HELD_SUMS // queries.size)

    def values_of(texts: list[bytes]) -> np.ndarray:
        """What each word adds to the score of each text."""
        values = np.zeros((len(number), len(texts)), np.int64)
        for d, text in enumerate(texts):
            own = terms(text, LETTERS_AND_DIGITS)
            counts = Counter(own)
            known = list(number.keys() & counts.keys())
            if known:
                times, at = np.array([counts[x] for x in known]), np.array([number[x] for x in known])
                norm = 100 - LENGTH_SHARE + LENGTH_SHARE * len(own) * documents // length
                values[at, d] = weights[at] * (UNIT * times // (1000 * times + SATURATION * norm))
        return values

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bar = np.ones(len(item_ids), np.int64)
        for batch in small_slices(batches, "text"):
            batch = batch.take(pc.sort_indices(batch.column("doc_id"), null_placement="at_end"))
            for low in range(0, batch.num_rows, columns):
                part = batch.slice(low, columns)
                scores = queries.sums(values_of(part.column("text").to_pylist()))
                found = []
                for q, own in enumerate(scores):
                    # Documents that equal the bar pass, as their ids may be smaller than those before.
                    able = np.flatnonzero(own >= bar[q])
                    if len(able) >= k:
                        able = able[np.argsort(-own[able], kind="stable")[:k]]
                        bar[q] = own[able[-1]]
                    found.append(able)
                q, d = np.repeat(np.arange(len(found)), [len(x) for x in found]), np.concatenate(found)
                yield pa.RecordBatch.from_arrays([item_ids.take(pa.array(q)), part.column("doc_id").take(pa.array(d)), pa.array(scores[q, d])], ["item_id", "doc_id", "score"])

    return run


def best_documents(documents: DataFrame, queries: DataFrame, k: int = 50, id_column: str = "doc_id", text_column: str = "text", query_id_column: str = "item_id",
                   query_text_column: str = "text") -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of each query's ``k`` best documents by BM25 in whole numbers."""
    texts = documents.select(F.col(id_column).alias("doc_id"), utf8_text(text_column).alias("text"))
    items = queries.select(F.col(query_id_column).alias("item_id"), utf8_text(query_text_column).alias("text"))
    doc_kind, item_kind = (x.schema[0].dataType.simpleString() for x in (texts, items))
    spread = texts.select("text").mapInArrow(_spread, "word string, documents long, length long")
    spread = spread.groupBy("word").agg(F.sum("documents").alias("documents"), F.sum("length").alias("length"))
    asked = items.mapInArrow(_query_words, f"item_id {item_kind}, word string").distinct().withColumn("asked", F.lit(True))
    # The row without a word keeps the number of documents and of all their words.
    known = stored(spread.join(asked, "word", "left").where("asked or word is null"))
    n_words = known.count()
    total = known.where("word is null").first()
    shape = f"item_id {item_kind}, doc_id {doc_kind}, score long"
    best = queries.sparkSession.createDataFrame([], shape)
    n_blocks = -(-n_words // BLOCK_WORDS)
    for block in range(n_blocks):
        own = known.where("asked").where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).select("item_id", "word", "documents").toArrow()
        if own.num_rows:
            ids = own.column("item_id").combine_chunks().dictionary_encode(null_encoding="encode")
            words, spread_of = [x.encode() for x in own.column("word").to_pylist()], own.column("documents").to_pylist()
            sets: list[set[bytes]] = [set() for _ in ids.dictionary]
            for q, word in zip(ids.indices.to_pylist(), words):
                sets[q].add(word)
            shared, of = SharedSums(sets), dict(zip(words, spread_of))
            weights = np.array([math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * of[w] + 1))) for w in shared.words])
            search = _possible_best(shared, ids.dictionary, weights, total["documents"], total["length"], k)
            best = best.unionByName(stored(texts.mapInArrow(search, shape)))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last()))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
