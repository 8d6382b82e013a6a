"""Toxic passages and a toxicity score for documents, by a linear-chain conditional random field over their words.

Labels say which documents are toxic, not which words.  So words and their beginnings are counted in labelled documents of each kind; a word
of a toxic document that toxic documents have far more often than others is labelled as toxic, every other one as clean.  The field learns
from these words how much such evidence counts, and how toxic words follow each other within a sentence.  Its forward pass gives the chance
that a document has no toxic word at all, which isotonic regression turns into a score; forward and backward pass together give each
word's chance, and so the offending places.

A labelled document is always judged without its own counts, so that the score of a new one means the same.  Beginnings of words count as
well as whole words, so unseen inflections are found.  Fitting takes at most ``sample`` documents of each label, chosen by hash; scoring
covers every text in one pass without a shuffle.  Only the text enters a score.

Edge cases: null and empty texts have no toxic word and the score of such a text; sentences of over ``LONGEST`` words are tagged in pieces of that
size; equal texts teach once; unlabelled rows teach nothing; without labels of both kinds every score is their share, or 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.quality import isotonic
from ledgerlens.llm.storage import stored
from ledgerlens.llm.terms import LETTERS, utf8_text
from ledgerlens.llm.words import small_slices

END = ord(".")
#: What becomes of each byte: letters in lower case, ends of sentences, or white space.
SENTENCES = bytes(END if b in b".!?\n" else k for b, k in enumerate(LETTERS))
WORD_OR_END = re.compile(rb"[^ .]+|\.")
BEGINNINGS = (3, 4, 5, 6)
#: Kinds of evidence kept, the strongest first, and sentences that the field learns from.
MOST_EVIDENCE, MOST_SENTENCES = 1 << 15, 20_000
#: Documents that an unknown word counts as, and the log-odds from which a word is labelled.
PRIOR, LABELLED = 1.0, 2.0
LONGEST = 256
CACHED_WORDS = 1 << 19
STEPS_PER_LEVEL = 20

TOXIC, CLEAN, UNKNOWN = 1, 0, -1


def split_words(text: bytes) -> list[bytes]:
    """The words of a text, with a full stop for each end of a sentence."""
    return text.translate(SENTENCES).replace(b".", b" . ").split()


def evidence_keys(word: bytes) -> list[bytes]:
    """A word as a whole, and its beginnings, in lower case beyond ASCII too."""
    if not word.isascii():
        word = word.decode(errors="replace").lower().encode()
    return [word, *(word[:k] + b"*" for k in BEGINNINGS if len(word) >= k)]


def chains(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the sentences between the given ends begin and how long they are, longest first."""
    starts = np.concatenate([[0], ends[:-1] + 1])
    sizes = ends - starts
    pieces = -(-sizes // LONGEST)
    part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts, left = np.repeat(starts, pieces) + part * LONGEST, np.repeat(sizes, pieces) - part * LONGEST
    sizes = np.minimum(left, LONGEST)
    order = np.argsort(-sizes, kind="stable")
    return starts[order], sizes[order]


def forward(odds: np.ndarray, ends: np.ndarray, enter: float, stay: float) -> np.ndarray:
    """For each word, the odds of toxic over clean given the sentence up to it."""
    out = np.zeros(len(odds))
    starts, sizes = chains(ends)
    before = np.zeros(len(starts))
    for t in range(int(sizes[0]) if len(sizes) else 0):
        n = int(np.searchsorted(-sizes, -t))
        at, before = starts[:n] + t, before[:n]
        before = odds[at] * (enter + before * stay) / (1 + before)
        out[at] = before
    return out


def backward(odds: np.ndarray, ends: np.ndarray, enter: float, stay: float) -> np.ndarray:
    """For each word, how much likelier the rest of the sentence is after a toxic word than after a clean one."""
    out = np.ones(len(odds))
    starts, sizes = chains(ends)
    for t in range(int(sizes[0]) - 1 if len(sizes) else 0, 0, -1):
        at = starts[: int(np.searchsorted(-sizes, -t))] + t
        after = odds[at] * out[at]
        out[at - 1] = (1 + stay * after) / (1 + enter * after)
    return out


@dataclass
class ToxicityModel:
    #: Labelled texts of each kind, and how many of them have each word or beginning.
    toxic: int
    clean: int
    counts: dict[bytes, tuple[int, int]]
    #: What whole words and beginnings count, and the potentials of entering and staying in a toxic passage.
    weights: np.ndarray
    levels: np.ndarray
    values: np.ndarray

    def evidence(self, word: bytes, label: int = UNKNOWN) -> tuple[float, float]:
        """Log-odds that a document is toxic because of the whole word, and because of its beginning; 0 if it is not.

        The counts leave out one document of the given label, in which the word stands.
        """
        toxic, clean = max(self.toxic - (label == TOXIC), 1), max(self.clean - (label == CLEAN), 1)
        share, found = toxic / (toxic + clean), []
        for i, key in enumerate(evidence_keys(word)):
            if key in self.counts:
                a, b = self.counts[key]
                a, b = max(a - (label == TOXIC), 0) + PRIOR * share, max(b - (label == CLEAN), 0) + PRIOR * (1 - share)
                found.append((i == 0, max(0.0, float(np.log(a / b * clean / toxic)))))
        return max((x for whole, x in found if whole), default=0.0), max((x for whole, x in found if not whole), default=0.0)

    def odds(self, evidence: np.ndarray) -> np.ndarray:
        return np.exp(np.minimum(evidence @ self.weights[:2], 30))

    def tagged(self, texts: list[bytes], odds_of: WordOdds) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For all words of the texts: their odds, the forward odds, where sentences end and where texts end."""
        words = [split_words(x) for x in texts]
        sizes = np.array([len(x) + 1 for x in words])
        odds = np.fromiter((odds_of[w] for own in words for w in (*own, b".")), float, int(sizes.sum()))
        ends = np.flatnonzero(odds == 0)
        return odds, forward(odds, ends, *np.exp(self.weights[2:])), ends, np.cumsum(sizes)

    def level(self, before: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
        """Each text's log-odds of having a toxic word.

        The little chance that the field leaves to words without any evidence is taken off, or it would add up in long texts.
        """
        enter, stay = np.exp(self.weights[2:])
        usual = np.log1p(((stay - 1) + np.sqrt((stay - 1) ** 2 + 4 * enter)) / 2)  # where the forward odds of such words settle
        surprise = np.diff(np.cumsum(np.maximum(np.log1p(before) - usual, 0))[text_ends - 1], prepend=0)
        return np.clip(np.log(np.expm1(np.clip(surprise, 1e-9, 50))), -20, 20)

    def scores(self, level: np.ndarray) -> np.ndarray:
        """The calibrated chance, with a trace of the level itself so that equal chances keep their order."""
        return 0.998 * np.interp(level, self.levels, self.values) + 0.002 / (1 + np.exp(-level))


class WordOdds(dict):
    """Each word's odds of being toxic by itself, worked out once; the end of a sentence has none."""

    def __init__(self, model: ToxicityModel, label: int = UNKNOWN):
        self.model, self.label = model, label

    def __missing__(self, word: bytes) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        if word == b".":
            odds = 0.0
        elif self.model.counts.keys().isdisjoint(evidence_keys(word)):
            odds = 1.0
        else:
            odds = float(self.model.odds(np.array(self.model.evidence(word, self.label))))
        self[word] = odds
        return odds


def _evidence_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_slices(batches, "text", 1 << 23):
        counts = Counter(), Counter()
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            counts[toxic].update({key for word in set(split_words(text)) for key in evidence_keys(word)})
        for toxic, own in enumerate(counts):
            yield pa.RecordBatch.from_arrays([pa.array([*own], pa.binary()), pa.array([*own.values()], pa.int64()), pa.array([toxic] * len(own), pa.int64())], ["key", "texts", "toxic"])


def _labelled_sentences(model: ToxicityModel):
    """Sentences with any evidence: each word's evidence, and whether it is labelled toxic."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text"):
            whole, begins, labels = [], [], []
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                for sentence in text.translate(SENTENCES).split(b"."):
                    found = [model.evidence(word, toxic) for word in sentence.split()[:LONGEST]]
                    if any(map(any, found)):
                        a, b = zip(*found)
                        whole.append(a)
                        begins.append(b)
                        labels.append([bool(toxic) and max(x) >= LABELLED for x in found])
            yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.list_(pa.float64())) for x in (whole, begins)), pa.array(labels, pa.list_(pa.bool_()))], ["whole", "begins", "labels"])

    return run


def learned_weights(evidence: np.ndarray, labels: np.ndarray, ends: np.ndarray, steps: int = 150) -> np.ndarray:
    """The field's weights that make the labels of all sentences likeliest, with a light pull towards zero."""
    weights = np.array([1.0, 1.0, -4.0, 0.0])
    first, second = np.zeros(4), np.zeros(4)
    inside = np.ones(len(labels), bool)
    inside[ends] = False
    follows = np.flatnonzero(inside[1:] & inside[:-1]) + 1
    seen = np.array([*labels[inside] @ evidence[inside], 0, (labels[follows] * labels[follows - 1]).sum()])
    seen[2] = labels[inside].sum() - seen[3]
    for step in range(1, steps + 1):
        odds = np.where(inside, np.exp(np.minimum(evidence @ weights[:2], 30)), 0)
        enter, stay = np.exp(weights[2:])
        before, after = forward(odds, ends, enter, stay), backward(odds, ends, enter, stay)
        chance = before * after / (1 + before * after)
        r, x = before[follows - 1], odds[follows] * after[follows]
        both = (r * stay * x / (1 + r + enter * x + r * stay * x)).sum()
        expected = np.array([*chance[inside] @ evidence[inside], chance[inside].sum() - both, both])
        gradient = (seen - expected) / inside.sum() - 1e-4 * weights
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        weights = weights + 0.1 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return weights


def _levels(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odds_of = {label: WordOdds(model, label) for label in (CLEAN, TOXIC)}
        for batch in small_slices(batches, "text"):
            for label in (CLEAN, TOXIC):
                texts = [t for t, x in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()) if x == label]
                if texts:
                    _, before, _, text_ends = model.tagged(texts, odds_of[label])
                    level = np.rint(model.level(before, text_ends) * STEPS_PER_LEVEL).astype(int)
                    yield pa.RecordBatch.from_arrays([pa.array(level), pa.array([label] * len(texts), pa.int64())], ["level", "toxic"])

    return run


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample: int = 10_000, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Learn from at most ``sample`` labelled documents of each kind what ``label_column`` (1 or 0) marks."""
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("long").alias("toxic")).where("id is not null and toxic in (0, 1)")
    size = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = size.get(TOXIC, 0) / max(1, sum(size.values()))
    nothing = ToxicityModel(0, 0, {}, np.array([0.0, 0.0, -50.0, -50.0]), np.array([0.0]), np.array([share]))
    if len(size) < 2:
        return nothing
    chosen = [known.where(F.col("toxic") == x).orderBy(F.xxhash64("id"), "id").limit(sample) for x in (TOXIC, CLEAN)]
    texts = documents.select(F.col(id_column).alias("id"), utf8_text(text_column).alias("text"))
    # At most ``sample`` ids of each kind, so the texts themselves stay where they are.
    train = stored(texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "id").select("text", "toxic").distinct())
    texts_of = {r["toxic"]: r["count"] for r in train.groupBy("toxic").count().collect()}
    if len(texts_of) < 2:
        return nothing
    n_toxic, n_clean = texts_of[TOXIC], texts_of[CLEAN]
    counted = (train.mapInArrow(_evidence_counts, "key binary, texts long, toxic long").groupBy("key")
               .agg(*(F.coalesce(F.sum(F.when(F.col("toxic") == x, F.col("texts"))), F.lit(0)).alias(n) for n, x in (("a", TOXIC), ("b", CLEAN)))))
    strength = (F.col("a") + PRIOR * n_toxic / (n_toxic + n_clean)) / (F.col("b") + PRIOR * n_clean / (n_toxic + n_clean)) * n_clean / n_toxic
    strong = counted.where((F.col("a") > 1) & (strength > 2)).orderBy(strength.desc(), "key").limit(MOST_EVIDENCE).toArrow()
    model = ToxicityModel(n_toxic, n_clean, dict(zip(strong["key"].to_pylist(), zip(strong["a"].to_pylist(), strong["b"].to_pylist()))), nothing.weights, nothing.levels, nothing.values)
    sentences = (train.repartition(F.xxhash64("text")).mapInArrow(_labelled_sentences(model), "whole array<double>, begins array<double>, labels array<boolean>")
                 .orderBy(F.xxhash64("whole", "begins")).limit(MOST_SENTENCES).toArrow())
    if sentences.num_rows:
        ended = lambda name: np.concatenate([x for own in sentences[name].to_pylist() for x in (own, [0])]).astype(float)
        ends = np.cumsum([len(x) + 1 for x in sentences["labels"].to_pylist()]) - 1
        model.weights = learned_weights(np.stack([ended("whole"), ended("begins")], 1), ended("labels"), ends)
    bins = train.mapInArrow(_levels(model), "level long, toxic long").groupBy("level").agg(F.sum("toxic"), F.count("*")).orderBy("level").collect()
    level, toxic, count = np.array(bins, float).T
    # Each kind counts as often as it is labelled, however many of it were taken.
    toxic, clean = toxic * size[TOXIC] / n_toxic, (count - toxic) * size[CLEAN] / n_clean
    model.levels, model.values = level / STEPS_PER_LEVEL, isotonic(level, toxic, toxic + clean)
    return model


def _spans(text: bytes, chance: np.ndarray) -> list[dict[str, int]]:
    """Where neighbouring words that are likelier toxic than not begin and end, in characters."""
    found: list[list[int]] = []
    last = -2
    places = [m.span() for m in WORD_OR_END.finditer(text.translate(SENTENCES))]
    for k in np.flatnonzero(chance >= 0.5):
        if k == last + 1:
            found[-1][1] = places[k][1]
        else:
            found.append([*places[k]])
        last = k
    characters = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    return [{"start": int(characters[a]), "end": int(characters[b])} for a, b in found]


def with_toxicity(documents: DataFrame, model: ToxicityModel, text_column: str = "text", score_column: str = "toxicity", spans_column: str = "toxic_spans") -> DataFrame:
    """The documents with two more columns: how likely the text is toxic, from 0 to 1, and the offending places as ``start`` and ``end`` in characters."""
    shape = documents.select("*", F.lit(0.0).alias(score_column), F.lit(None).cast("array<struct<start: int, end: int>>").alias(spans_column)).schema
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odds_of = WordOdds(model)
        for batch in small_slices(batches, text_column):
            texts = [(x or "").encode() for x in batch.column(text_column).to_pylist()]
            odds, before, ends, text_ends = model.tagged(texts, odds_of)
            after = backward(odds, ends, *np.exp(model.weights[2:]))
            chance = before * after / (1 + before * after)
            likely = np.add.reduceat(chance >= 0.5, text_ends - np.diff(text_ends, prepend=0)) > 0
            spans = [_spans(text, chance[low:high]) if some else [] for text, some, low, high in zip(texts, likely, [0, *text_ends[:-1]], text_ends)]
            scores = model.scores(model.level(before, text_ends))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), pa.array(spans, spans_type)], [*batch.schema.names, score_column, spans_column])

    return documents.mapInArrow(run, shape)
