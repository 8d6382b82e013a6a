"""Token sequences for training in which each document is followed by the documents most like it.

Every document is tokenized once and its token ids are stored; all later steps work on them.  Its terms are its pairs of neighbouring tokens,
which are about as telling as words.  In how many documents each term occurs is counted over all documents, and gives the BM25 weights.
A shuffle brings documents together that share their heaviest term, of those common
enough to fill a shard.  There they are gathered into shards of bounded size, each with an inverted index over its terms.
A seed document starts a window; the unused documents that match it best follow greedily until the window is
full.  The document cut there goes on in the next window and is its seed.  As documents may be cut anywhere, only the end of a
shard is left over; it is split into sequences whose lengths are powers of two, which need no padding.

A term of more documents than a shard holds is split into as many places as they fill, by the documents' heaviest rarer term if they have
one, so neither a hot term nor a large group of copies gathers in one task.  The table of counts has a fixed size, whatever the size of
the corpus: terms that fall on the same entry count together, which makes rare ones look a little less rare.

Edge cases: a null or empty text is only its end mark; a very long text fills windows of its own;
repeated rows are packed each by itself; equal scores go to the earlier document.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.llm.words import small_slices
from ledgerlens.llm.worker_cache import kept_in_worker

SHARD_TOKENS = 1 << 20
#: Entries of the table of document counts, as a power of two.
TERM_BITS = 18
K1, B = 1.2, 0.75
WEIGHT_GRID = 1 << 20
#: Documents of a shard up to which a table of all their pairs is small (32 MB).
MOST_PAIRED = 2048
#: Where a byte-level vocabulary splits text before joining bytes, if no gap has more than two white-space characters.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"""
#: The same for any gap: all but its last character stay together. Looking ahead makes it slower.
SPLIT_AT_GAPS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: A gap from which looking ahead gets slow.
LONG_GAP = re.compile(r"\s{1000}")


def byte_level_encoder(tokenizer_file: str) -> Callable[[str], np.ndarray]:
    """Token ids of a text as the ``tokenizers`` library gives them for a byte-level BPE file.

    Its vocabulary is run by ``tiktoken``, which gives the same ids in a fraction of the time; texts with very long gaps go to ``tokenizers``.
    """
    import tiktoken
    import tokenizers

    with open(tokenizer_file, encoding="utf8") as file:
        content = json.load(file)
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(x for x in range(256) if x not in shown)}
    special = {x["content"]: x["id"] for x in content["added_tokens"]}
    ranks = {bytes(map(byte.__getitem__, text)): i for text, i in content["model"]["vocab"].items() if text not in special}
    quick, careful = (tiktoken.Encoding("byte_level", pat_str=x, mergeable_ranks=ranks, special_tokens=special) for x in (SPLIT, SPLIT_AT_GAPS))
    # A special token ends the text before it, and a gap at the end stays whole.
    wide_gap = re.compile("|".join([r"\s\s(?:\s|\Z", *map(re.escape, special)]) + ")")

    def encode(text: str) -> np.ndarray:
        if not wide_gap.search(text):
            return quick.encode_to_numpy(text, allowed_special="all")
        if not LONG_GAP.search(text):
            return careful.encode_to_numpy(text, allowed_special="all")
        exact = kept_in_worker(tokenizers.Tokenizer.from_file, tokenizer_file)
        return np.array(exact.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


@dataclass
class CorpusTerms:
    """How many documents there are, their mean length, and in how many of them the terms of each entry occur."""

    documents: int
    mean: float
    spread: np.ndarray

    def weights(self, terms: np.ndarray, counts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """BM25 weights of terms that occur ``counts`` times in texts of ``length`` tokens; one that most documents have weighs nothing."""
        spread = self.spread[terms]
        rarity = np.log(np.maximum((self.documents - spread + 0.5) / (spread + 0.5), 1))
        return rarity * counts * (K1 + 1) / (counts + K1 * (1 - B + B * length / self.mean))


def document_terms(ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, term, how often it occurs there), by document and term.

    A document's terms are its pairs of neighbouring tokens, which are about as telling as words, as entries of a table of fixed size.
    """
    sizes = np.array([len(x) for x in ids])
    tokens = np.concatenate(ids).astype(np.uint64)
    term = tokens * np.uint64(0x9E3779B97F4A7C15)
    term[:-1] += tokens[1:] * np.uint64(0xBF58476D1CE4E5B9)
    term >>= np.uint64(64 - TERM_BITS)
    last = np.cumsum(sizes) - 1
    term[last[sizes == 1]] = 0
    paired = np.ones(len(term), bool)
    paired[last[sizes > 1]] = False
    key = (term.view(np.int64) | np.repeat(np.arange(len(ids)) << TERM_BITS, sizes))[paired]
    key.sort()
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    return key[first] >> TERM_BITS, key[first] & ((1 << TERM_BITS) - 1), np.diff(first, append=len(key))


class LexicalIndex:
    """BM25 over the terms of a shard's documents, weighted by the whole corpus.

    Terms of many of the documents are summed for all pairs of documents by one matrix product, the others from lists of their documents.
    """

    def __init__(self, ids: list[np.ndarray], corpus: CorpusTerms):
        self.n = len(ids)
        docs, term, counts = document_terms(ids)
        # On a grid of binary fractions sums are exact, so equal documents score equally in whatever order they are added.
        weight = np.round(corpus.weights(term, counts, np.array([len(x) for x in ids], float)[docs]) * WEIGHT_GRID) / WEIGHT_GRID
        told = weight > 0
        docs, term, weight = docs[told], term[told], weight[told]
        self.shared = None
        if self.n <= MOST_PAIRED:
            wide = np.bincount(term, minlength=1 << TERM_BITS) >= max(2, self.n / 8)
            own = wide[term]
            table = np.zeros((self.n, wide.sum()))
            table[docs[own], (np.cumsum(wide) - 1)[term[own]]] = weight[own]
            self.shared = (table > 0).astype(float) @ table.T
            docs, term, weight = docs[~own], term[~own], weight[~own]
        self.terms = np.split(term, np.searchsorted(docs, np.arange(1, self.n)))
        by = np.sort(term << 32 | np.arange(len(term))) & 0xFFFFFFFF
        self._list(docs[by], term[by], weight[by])

    def _list(self, docs: np.ndarray, term: np.ndarray, weight: np.ndarray) -> None:
        self.docs, self.term, self.weight = docs, term, weight
        self.many = np.bincount(term, minlength=1 << TERM_BITS)
        self.begin = np.cumsum(self.many) - self.many

    def keep(self, some: np.ndarray) -> None:
        """Leave the other documents, whose scores no longer matter, out of the lists."""
        kept = some[self.docs]
        self._list(self.docs[kept], self.term[kept], self.weight[kept])

    def scores(self, doc: int) -> np.ndarray:
        """Every document's score for the distinct terms of one document; right for those still listed."""
        terms = self.terms[doc]
        count = self.many[terms]
        end = np.cumsum(count)
        at = np.repeat(self.begin[terms] - end + count, count)
        at += np.arange(len(at))
        scores = np.bincount(self.docs[at], self.weight[at], self.n)
        return scores if self.shared is None else scores + self.shared[doc]


def best_first(scores: np.ndarray, some: int = 32) -> Iterator[int]:
    """Documents from the highest score on, ties in order; most windows need but ``some``, and only others sort them all."""
    if len(scores) > some:
        bar = np.partition(scores, -some)[-some]
        top = np.flatnonzero(scores > bar)
        yield from top[np.argsort(-scores[top], kind="stable")]
        scores = np.where(scores > bar, -2, scores)
    order = np.argsort(-scores, kind="stable")
    yield from order[: len(order) - int((scores == -2).sum())]


def packed_order(index: LexicalIndex, lengths: list[int], window: int) -> list[int]:
    """Documents in the order in which they fill the windows."""
    unused, order, fill, following = np.ones(len(lengths), bool), [], 0, 0
    listed = len(lengths)
    while len(order) < len(lengths):
        while order and not unused[following]:
            following += 1
        seed = order[-1] if order and fill else following
        if unused[seed]:
            unused[seed] = False
            order.append(seed)
            fill = (fill + lengths[seed]) % window
            if not fill:
                continue
        if len(lengths) - len(order) < 0.7 * listed:  # used documents need no scores
            listed = len(lengths) - len(order)
            index.keep(unused)
        scores = np.where(unused, index.scores(seed), -1)
        for doc in best_first(scores):
            if not unused[doc]:
                break
            unused[doc] = False
            order.append(int(doc))
            fill += lengths[doc]
            if fill >= window:
                fill %= window
                break
    return order


def _pieces(ids: list[np.ndarray], order: list[int], window: int, sequence: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of every piece."""
    left = sum(map(len, ids))
    size, offset = window, 0
    for doc in order:
        start, own = 0, ids[doc]
        while start < len(own):
            if not offset:
                size = window if left >= window else 1 << (left.bit_length() - 1)
            n = min(len(own) - start, size - offset)
            yield doc, start, n, sequence, offset
            start, offset, left = start + n, offset + n, left - n
            if offset == size:
                sequence, offset = sequence + 1, 0


def id_type(tokenizer_file: str, end_id: int) -> str:
    """The smallest type that holds every token id."""
    with open(tokenizer_file, encoding="utf8") as file:
        content = json.load(file)
    most = max(end_id, *content["model"]["vocab"].values(), *(x["id"] for x in content["added_tokens"]))
    return "<u2" if most < 1 << 16 else "<u4"


def _as_bytes(ids: list[np.ndarray], kind: str) -> pa.Array:
    """Lists of token ids as one binary value each, which Spark moves much faster than arrays."""
    flat = np.concatenate(ids).astype(kind)
    offsets = np.cumsum([0, *map(len, ids)], dtype=np.int64) * flat.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(flat)]).cast(pa.binary())


def _from_bytes(column: pa.Array, kind: str) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), kind) for x in column]


def _tokenized(tokenizer_file: str, end_id: int, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = kept_in_worker(byte_level_encoder, tokenizer_file)
        for batch in small_slices(batches, "text", 1 << 20):
            ids = [np.append(encode(x or ""), np.uint32(end_id)) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("own"), _as_bytes(ids, kind)], ["doc_id", "own", "ids"])

    return run


def _term_spread(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[pa.RecordBatch]:
    """In how many documents of a task each term occurs; the row without a term has all documents and their length."""
    spread, documents, length = np.zeros(0, np.int64), 0, 0
    for batch in small_slices(batches, "ids"):
        ids = _from_bytes(batch.column("ids"), kind)
        own = np.bincount(document_terms(ids)[1], minlength=len(spread))
        own[: len(spread)] += spread
        spread, documents, length = own, documents + len(ids), length + sum(map(len, ids))
    tokens = np.flatnonzero(spread)
    last = np.arange(len(tokens) + 1) == len(tokens)
    columns = [pa.array(np.append(tokens, 0), mask=last), pa.array(np.append(spread[tokens], documents)), pa.array(last * length)]
    yield pa.RecordBatch.from_arrays(columns, ["term", "spread", "length"])


def _placer(corpus: CorpusTerms, kind: str):
    fill = int(np.ceil(SHARD_TOKENS / corpus.mean))  # about as many documents as a shard holds

    def places(ids: list[np.ndarray], own: np.ndarray) -> list[np.ndarray]:
        """Each document's heaviest term that can fill a shard, part of that term's documents, and heaviest rarer term."""
        docs, term, counts = document_terms(ids)
        spread, weight = corpus.spread[term], corpus.weights(term, counts, np.array([len(x) for x in ids])[docs])
        every = np.arange(len(ids))
        begin = np.searchsorted(docs, every)

        def heaviest(some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """The first of each document's heaviest terms among some, and whether it has one."""
            own_weight = np.where(some, weight, -1)
            best = np.flatnonzero(own_weight == np.maximum.reduceat(own_weight, begin)[docs])
            at = best[np.searchsorted(docs[best], every)]
            return at, own_weight[at] >= 0

        (first, wide), (second, rare) = heaviest(spread >= fill), heaviest((spread > 1) & (spread < fill))
        many = np.where(wide, spread[first], corpus.documents)
        return [np.where(wide, term[first], -1), np.where(rare, term[second], own) % -(-many // fill), np.where(rare, term[second], -1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "ids"):
            found = places(_from_bytes(batch.column("ids"), kind), batch.column("own").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found)], [*batch.schema.names, "lead", "part", "second"])

    return run


def _gathered(texts: DataFrame, tokenizer_file: str, end_id: int, kind: str) -> tuple[DataFrame, CorpusTerms]:
    """The tokenized documents with similar ones in the same partition, next to each other, and the corpus's term counts."""
    shape = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, own long, ids binary"
    tokenized = stored(texts.withColumn("own", F.xxhash64("doc_id", "text")).mapInArrow(_tokenized(tokenizer_file, end_id, kind), shape))
    counted = tokenized.select("ids").mapInArrow(partial(_term_spread, kind=kind), "term long, spread long, length long").groupBy("term").agg(F.sum("spread").alias("spread"), F.sum("length").alias("length")).toPandas()
    whole, terms = counted[counted.term.isna()], counted[counted.term.notna()]
    documents, length = (int(whole[c].sum()) for c in ("spread", "length"))
    spread = np.zeros(int(terms.term.max()) + 1 if len(terms) else 0, np.int64)
    spread[terms.term.astype(int)] = terms.spread
    corpus = CorpusTerms(documents, length / max(1, documents) or 1.0, spread)
    placed = tokenized.mapInArrow(_placer(corpus, kind), f"{shape}, lead long, part long, second long")
    return placed.repartition("lead", "part").sortWithinPartitions("lead", "part", "second", "own").select("doc_id", "ids"), corpus


def _packer(window: int, corpus: CorpusTerms, kind: str):
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        doc_ids: list[pa.Array] = []
        ids: list[np.ndarray] = []

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            sizes = np.array([len(x) for x in ids])
            order = packed_order(LexicalIndex(ids, corpus), sizes.tolist(), window)
            doc, start, length, number, offset = map(np.array, zip(*_pieces(ids, order, window, sequence)))
            sequence = int(number[-1]) + 1
            own = pa.ListArray.from_arrays(np.cumsum([0, *length]).astype(np.int32), np.concatenate([ids[d][s : s + n] for d, s, n in zip(doc, start, length)]).astype(np.int32))
            return pa.RecordBatch.from_arrays([pa.concat_arrays(doc_ids).take(pa.array(doc)), *map(pa.array, (start, length)), own, *map(pa.array, (sizes[doc], number, offset))], names)

        tokens = 0
        for batch in small_slices(batches, "ids"):
            doc_ids.append(batch.column("doc_id"))
            new = _from_bytes(batch.column("ids"), kind)
            ids.extend(new)
            tokens += sum(map(len, new))
            if tokens >= SHARD_TOKENS:
                yield packed()
                doc_ids, ids, tokens = [], [], 0
        if tokens:
            yield packed()

    return run


def packed_sequences(documents: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``start``, ``length``, ``ids`` (its tokens), ``doc_tokens``, ``sequence_id`` and ``offset``.

    A sequence is the ``ids`` of its pieces by ``offset``.

    ``tokenizer_file`` is a byte-level BPE file at a path that every executor has; ``end_id`` ends each document.
    """
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    stored_as = id_type(tokenizer_file, end_id)
    gathered, corpus = _gathered(texts, tokenizer_file, end_id, stored_as)
    return gathered.mapInArrow(_packer(window, corpus, stored_as), f"doc_id {kind}, start long, length long, ids array<int>, doc_tokens long, sequence_id long, offset long")
