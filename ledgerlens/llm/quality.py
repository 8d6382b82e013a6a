"""A document quality classifier: kernel ridge regression with random Fourier features and isotonic calibration.

Each text becomes a few statistics (lengths, shares of kinds of characters, repetition of words).  Random cosines of
them approximate a Gaussian kernel.  Every partition sums its part of the normal equations, so fitting moves a
matrix and not the documents.  The equations are kept apart by fold; scores of rows by a model that has not
seen them are calibrated by isotonic regression over a histogram of fixed size.

Only the text enters a score.  Scoring is one pass without a shuffle.

Edge cases: null and empty texts have statistics of zeros and get a score like any other; rows without a label
teach nothing; a repeated labelled row counts as often as it occurs; without labels of both kinds every score is their share, or 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.llm.words import WHITE_SPACE, small_slices, utf8, word_hashes

FOURIER_FEATURES = 160
KERNEL_WIDTH = 5.0
RIDGE = 1e-3
FOLDS = 4
BINS = 1000

_BYTE = np.arange(256)
#: Kinds of bytes whose shares are statistics.
BYTE_KINDS = np.stack([
    (_BYTE >= 65) & (_BYTE <= 90), (_BYTE >= 97) & (_BYTE <= 122), (_BYTE >= 48) & (_BYTE <= 57), _BYTE == 32, _BYTE == 10,
    np.isin(_BYTE, [*b".,;:'\"()-?"]), np.isin(_BYTE, [*b"!#$%&*+/<=>@[]\\^_`{|}~"]), (_BYTE < 32) & (_BYTE != 10), _BYTE >= 128])


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics for each text."""
    raw, rows = utf8(column)
    hashes, begins, ends = word_hashes(raw, rows, WHITE_SPACE)
    at = np.searchsorted(begins, rows)
    out = np.zeros((len(column), len(BYTE_KINDS) + 9))
    symbol_end = BYTE_KINDS[6][raw[ends - 1]] if len(ends) else np.zeros(0, bool)
    for row, low, high, first, last in zip(out, rows[:-1], rows[1:], at[:-1], at[1:]):
        if first == last:
            continue
        own, size = hashes[first:last], ends[first:last] - begins[first:last]
        n = last - first
        counts = np.unique(own, return_counts=True)[1]
        row[:9] = BYTE_KINDS @ np.bincount(raw[low:high], minlength=256) / (high - low)
        row[9:] = (np.log1p(n), np.log1p(high - low), len(counts) / n, len(counts) / n**0.7, counts.max() / n,
                   (own[1:] == own[:-1]).mean() if n > 1 else 0, np.log1p(size.mean()), np.log1p(size.std()), symbol_end[first:last].mean())
    return out


@dataclass
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    levels: np.ndarray
    values: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """A constant, the scaled statistics and their random cosines."""
        scaled = np.clip((statistics - self.mean) / self.spread, -8, 8)
        random = np.random.default_rng(5)
        turns, phases = random.normal(0, 1 / KERNEL_WIDTH, (scaled.shape[1], FOURIER_FEATURES)), random.uniform(0, 2 * np.pi, FOURIER_FEATURES)
        return np.hstack([np.ones((len(scaled), 1)), scaled, np.sqrt(2 / FOURIER_FEATURES) * np.cos(scaled @ turns + phases)])

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.features(statistics) @ self.weights, self.levels, self.values), 0, 1)


def isotonic(levels: np.ndarray, good: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The non-decreasing shares that fit the counts best (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for g, n in zip(good, count):
        blocks.append([g, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.concatenate([np.full(int(k), g / n) for g, n, k in blocks])


def _sums(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            z = model.features(np.array(batch.column("statistics").to_pylist()).reshape(batch.num_rows, -1))
            y, fold = batch.column("good").to_numpy(), batch.column("fold").to_numpy()
            part = np.stack([z[fold == f].T @ np.hstack([z, y[:, None]])[fold == f] for f in range(FOLDS)])
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(FOLDS), total.shape[1])), pa.array(np.tile(np.arange(total.shape[1]), FOLDS)),
                                              pa.array(total.reshape(-1, total.shape[2]).tolist())], ["fold", "row", "sums"])

    return run


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_slices(batches, "text"):
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(text_statistics(batch.column("text")).tolist(), pa.list_(pa.float64()))], ["doc_id", "statistics"])


def fit_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> QualityModel:
    """Learn what ``label_column`` (1 or 0) marks from every labelled document."""
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    known = labels.select(F.col(id_column).alias("doc_id"), F.col(label_column).cast("double").alias("good")).where("doc_id is not null and good is not null")
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).alias("fold")
    train = stored(texts.mapInArrow(_statistics, f"doc_id {kind}, statistics array<double>").join(known, "doc_id").select("statistics", "good", fold))
    n = text_statistics(pa.array([""])).shape[1]
    at = [F.col("statistics")[i] for i in range(n)]
    total = train.agg(F.count("*"), F.avg("good"), *map(F.avg, at), *map(F.stddev_pop, at)).first()
    if not total[0] or total[1] in (0, 1):
        level = 0.5 if total[1] is None else total[1]
        model = QualityModel(np.zeros(n), np.ones(n), np.zeros(0), np.array([0.0]), np.array([level]))
        model.weights = np.zeros(model.features(np.zeros((1, n))).shape[1])
        return model
    model = QualityModel(np.array(total[2 : 2 + n]), np.maximum(np.array(total[2 + n :]), 1e-6), *(np.zeros(0),) * 3)
    size = model.features(np.zeros((1, n))).shape[1]
    partial = train.mapInArrow(_sums(model), "fold long, row long, sums array<double>")
    summed = partial.select("fold", "row", F.posexplode("sums").alias("column", "value")).groupBy("fold", "row", "column").agg(F.sum("value").alias("value"))
    sums = np.zeros((FOLDS, size, size + 1))
    for f, row, column, value in summed.collect():
        sums[f, row, column] = value

    def solved(s: np.ndarray) -> np.ndarray:
        return np.linalg.solve(s[:, :-1] + RIDGE * max(1.0, s[0, 0]) * np.diag([0.0, *np.ones(size - 1)]) + 1e-9 * np.eye(size), s[:, -1])

    model.weights = solved(sums.sum(0))
    others = np.stack([solved(sums.sum(0) - s) for s in sums])

    def levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z = model.features(np.array(batch.column("statistics").to_pylist()).reshape(batch.num_rows, -1))
            level = (z * others[batch.column("fold").to_numpy()]).sum(1)
            yield pa.RecordBatch.from_arrays([pa.array(np.rint(np.clip(level, -1, 2) * BINS).astype(int)), batch.column("good")], ["level", "good"])

    bins = np.array(train.mapInArrow(levels, "level long, good double").groupBy("level").agg(F.sum("good"), F.count("*")).orderBy("level").collect(), float)
    model.levels, model.values = bins[:, 0] / BINS, isotonic(*bins.T)
    return model


def with_quality(documents: DataFrame, model: QualityModel, text_column: str = "text", score_column: str = "quality_score") -> DataFrame:
    """The documents with one more column: how likely the text is good, from 0 to 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, text_column):
            score = model.scores(text_statistics(batch.column(text_column)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, score_column])

    return documents.mapInArrow(run, documents.select("*", F.lit(0.0).alias(score_column)).schema)
