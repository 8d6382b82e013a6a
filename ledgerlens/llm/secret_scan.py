"""Secrets in documents: fixed formats, and a character network that judges every other secret-like string in its context.

The formats (assignments to a password or key, cloud access keys, long hexadecimal strings) always count.  Every other run of
key-like characters is a candidate, unless it is a plain word.  A convolutional network over its characters and the text around it slides over
the whole candidate, and the highest score counts.

It learns from strings whose kind is known: findings of the formats are secrets; numbers, addresses, versions, paths and the like are harmless.
All others teach nothing, as they may well be secrets of another format.  Most secrets are shown without their surroundings and with their characters
drawn anew from all letters and digits, so that the network learns what random strings look like and not one format.  Its scores are
calibrated on held-out strings.  The threshold is even odds, or less where the asked recall needs it.

Training takes a bounded sample of labelled candidates (``sample`` of each label, by hash); scanning covers every text in one pass.

Edge cases: null and empty texts hold nothing; a span is found once; repeated documents are each reported; without candidates of both labels, only the formats count.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.llm.words import small_slices

#: Kinds in the order in which spans of one start are listed, with what they match and the least length of the last group.
FORMATS = (
    ("assign", re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 6),
    ("access", re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    ("hex", re.compile(r"((?<![0-9a-f])[0-9a-f]{24,})"), 24),
)
LEARNED = "learned"
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{6,}")
_WORD = "(?:[A-Z]?[a-z]+|[A-Z]+)"
#: Words with an end of a sentence or a hyphen, which are never secrets.
PLAIN = re.compile(f"{_WORD}(?:[.-]+{_WORD})*[.-]*")
#: Numbers, addresses, versions, dates, paths, names with a number: parts that are words or numbers.
HARMLESS = re.compile(f"[+/_.=-]*(?:(?:{_WORD}[0-9]{{0,4}}|[0-9]+)(?:[+/_.=-]+|$))+")
REDRAWN = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
BEFORE, INSIDE, AFTER = 20, 32, 8
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0123456789=:\"' +/_-.\n"
FILTERS, WIDTH = 24, 5

Span = tuple[int, int, int]


def format_spans(text: str) -> list[Span]:
    """(start, kind number, end) of every fixed format, in order."""
    return sorted((m.start(), kind, m.end()) for kind, (_, pattern, least) in enumerate(FORMATS) for m in pattern.finditer(text) if m.end(1) - m.start(1) >= least)


def candidates(text: str) -> Iterator[tuple[int, int]]:
    for m in CANDIDATE.finditer(text):
        if not PLAIN.fullmatch(m[0]):
            yield m.span()


def places(start: int, end: int) -> list[int]:
    """Where the network looks at a candidate: every half window, and its last characters."""
    return [*range(start, end - INSIDE, INSIDE // 2), max(start, end - INSIDE)]


def window(text: str, start: int, end: int) -> str:
    """A candidate's characters from one place on with their surroundings, at fixed places."""
    return text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0") + text[start : min(end, start + INSIDE)].ljust(INSIDE, "\0") + text[end : end + AFTER].ljust(AFTER, "\0")


def bare(shown: str, random: np.random.Generator, redrawn: bool) -> str:
    """A window without the surroundings; half of the ``redrawn`` ones with other letters and digits of the same number."""
    inside = shown[BEFORE:-AFTER]
    if redrawn and random.random() < 0.5:
        inside = "".join(REDRAWN[k] if c.isalnum() else c for c, k in zip(inside, random.integers(0, len(REDRAWN), len(inside))))
    around = " " if random.random() < 0.5 else "\0"
    return around * BEFORE + inside + around * AFTER


class CharacterNetwork:
    """One convolution over characters, the maximum over places inside and around the candidate, and a logistic output."""

    def __init__(self) -> None:
        random = np.random.default_rng(3)
        self.size = len(SYMBOLS) + 3
        self.parts = [random.normal(0, 0.15, (WIDTH * self.size, FILTERS)), np.zeros(FILTERS), random.normal(0, 0.2, 2 * FILTERS), np.zeros(1)]
        self.scale, self.shift, self.threshold = 1.0, 0.0, 0.5

    def encoded(self, windows: list[str]) -> np.ndarray:
        known = {c: i for i, c in enumerate(SYMBOLS)} | {c.upper(): len(SYMBOLS) for c in SYMBOLS[:26]}
        at = np.array([[known.get(c, len(SYMBOLS) + 1 + (c == "\0")) for c in x] for x in windows])
        places = np.eye(self.size, dtype=np.float32)[at]
        n = places.shape[1] - WIDTH + 1
        return np.concatenate([places[:, k : k + n] for k in range(WIDTH)], 2)

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden = np.maximum(x @ self.parts[0].astype(np.float32) + self.parts[1], 0)
        inside = np.arange(hidden.shape[1])
        inside = (inside >= BEFORE) & (inside < BEFORE + INSIDE)
        own, around = np.where(inside[:, None], hidden, -1).argmax(1), np.where(inside[:, None], -1, hidden).argmax(1)
        best = np.concatenate([own, around], 1)
        pooled = np.take_along_axis(np.concatenate([hidden, hidden], 2), best[:, None], 1)[:, 0]
        return pooled @ self.parts[2] + self.parts[3], pooled, best

    def fit(self, windows: list[str], labels: np.ndarray, recall: float, epochs: int = 6) -> None:
        random = np.random.default_rng(4)
        order = random.permutation(len(windows))
        held, order = order[: len(order) // 5], order[len(order) // 5 :]
        moments = [[np.zeros_like(p), np.zeros_like(p)] for p in self.parts]
        step = 0
        for _ in range(epochs):
            random.shuffle(order)
            for low in range(0, len(order), 128):
                own = order[low : low + 128]
                x = self.encoded([bare(windows[i], random, labels[i] > 0) if h else windows[i] for i, h in zip(own, random.random(len(own)) < 0.7)])
                level, pooled, best = self.forward(x)
                error = (1 / (1 + np.exp(-level)) - labels[own]) / len(own)
                back = error[:, None] * self.parts[2] * (pooled > 0)
                kernel = np.zeros_like(self.parts[0])
                for f in range(2 * FILTERS):
                    kernel[:, f % FILTERS] += back[:, f] @ x[np.arange(len(own)), best[:, f]]
                step += 1
                for p, m, g in zip(self.parts, moments, [kernel, back[:, :FILTERS].sum(0) + back[:, FILTERS:].sum(0), error @ pooled, error.sum(keepdims=True)]):
                    m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.99 * m[1] + 0.01 * g * g
                    p -= 0.01 * m[0] / (1 - 0.9**step) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)
        # Held-out strings are judged by themselves, as a secret of an unknown format has no telling surroundings.
        level, truth = self.levels([bare(windows[i], random, labels[i] > 0) for i in held]), labels[held]
        for _ in range(200):  # a logistic curve over the held-out levels, towards shares that never reach 0 or 1
            error = 1 / (1 + np.exp(-self.scale * level - self.shift)) - np.where(truth > 0, 0.99, 0.01)
            self.scale -= 0.1 * float((error * level).mean())
            self.shift -= 0.1 * float(error.mean())
        found = np.sort(1 / (1 + np.exp(-self.scale * level[truth > 0] - self.shift)))
        self.threshold = min(0.5, float(found[int((1 - recall) * len(found))])) if len(found) else 2.0

    def levels(self, windows: list[str]) -> np.ndarray:
        return np.concatenate([np.zeros(0), *(self.forward(self.encoded(windows[k : k + 512]))[0] for k in range(0, len(windows), 512))])

    def scores(self, windows: list[str]) -> np.ndarray:
        """The calibrated chance that each candidate is a secret."""
        return 1 / (1 + np.exp(-self.scale * self.levels(windows) - self.shift))


class Taken:
    """Tells in the time of a search whether a string overlaps one of the spans."""

    def __init__(self, spans: list[Span]):
        self.starts = [s for s, _, _ in spans]
        self.ends = list(accumulate((e for _, _, e in spans), max))

    def overlaps(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.ends[before - 1] > start


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates known to be secrets or harmless."""
    for batch in small_slices(batches, "text"):
        rows = set()
        for text in filter(None, batch.column("text").to_pylist()):
            taken = Taken(format_spans(text))
            for start, end in candidates(text):
                secret = taken.overlaps(start, end)
                if secret or HARMLESS.fullmatch(text, start, end):
                    rows.add((window(text, start, end), secret))
        yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in rows], pa.string()), pa.array([y for _, y in rows], pa.bool_())], ["window", "secret"])


def fit_secret_network(documents: DataFrame, sample: int = 4000, recall: float = 0.95, text_column: str = "text") -> CharacterNetwork | None:
    """A network trained on at most ``sample`` distinct candidates of each label, or none if one label has too few."""
    found = documents.select(F.col(text_column).alias("text")).mapInArrow(_labelled, "window string, secret boolean")
    labelled = stored(found.groupBy("window").agg(F.max("secret").alias("secret")).select("*", F.xxhash64("window").alias("key")))
    rows = [r for secret in (True, False) for r in labelled.where(F.col("secret") == secret).orderBy("key", "window").limit(sample).collect()]
    labels = np.array([r["secret"] for r in rows], float)
    if min(labels.sum(), (1 - labels).sum()) < 10:
        return None
    network = CharacterNetwork()
    network.fit([r["window"] for r in rows], labels, recall)
    return network


def secret_spans(documents: DataFrame, network: CharacterNetwork | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` and ``spans`` of every row.

    Spans are ``kind:start:end`` in characters, by start and then kind; the checksum covers those of the fixed formats.
    """
    kinds = [x for x, *_ in FORMATS] + [LEARNED]
    listed = lambda spans: ",".join(f"{kinds[k]}:{s}:{e}" for s, k, e in spans)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text"):
            texts = [x or "" for x in batch.column("text").to_pylist()]
            base = [format_spans(x) for x in texts]
            spans = [list(x) for x in base]
            if network:
                others = [(i, *c) for i, x in enumerate(texts) for taken in [Taken(base[i])] for c in candidates(x) if not taken.overlaps(*c)]
                looks = [(k, at) for k, (_, start, end) in enumerate(others) for at in places(start, end)]
                scores = network.scores([window(texts[others[k][0]], at, others[k][2]) for k, at in looks])
                for k in dict.fromkeys(k for (k, _), score in zip(looks, scores) if score >= network.threshold):
                    i, start, end = others[k]
                    spans[i].append((start, len(FORMATS), end))
            counts = [pa.array([sum(s[1] == k for s in x) for x in base], pa.int64()) for k in range(len(FORMATS))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, pa.array([sha256(listed(x).encode()).hexdigest() for x in base], pa.string()),
                                              pa.array([listed(sorted(x)) for x in spans], pa.string())], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
