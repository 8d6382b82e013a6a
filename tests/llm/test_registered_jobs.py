"""The corpus jobs as they run over a folder of tables, against plain Python definitions of their results."""

import math
import os
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from ledgerlens.llm import jobs, lexical_search

LETTERS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LETTERS_AND_DIGITS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def rows_of(odd_dir):
    return lambda table: pq.read_table(os.path.join(odd_dir, f"{table}.parquet")).to_pylist()


def held_out(doc_id, parts, part):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % parts == part


def ranking_quality(scores, labels):
    """The chance that a positive scores above a negative."""
    order = sorted(range(len(scores)), key=scores.__getitem__)
    positive = [k for k, i in enumerate(order) if labels[i]]
    n = len(positive)
    return (sum(positive) - n * (n - 1) / 2) / (n * (len(order) - n))


def test_source_divergence_equals_its_definition(spark, odd_dir, rows_of):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for row in rows_of("documents"):
        lang, source = row["lang"] or "", row["source"] or ""
        own = [x.translate(LOWER) for x in LETTERS.findall(row["text"] or "")]
        counts[lang, source].update(own)
        documents[lang].update(set(own))
    want = set()
    for lang, spread in documents.items():
        kept = [t for t, n in spread.items() if n >= 30]
        own = {s: c for (x, s), c in counts.items() if x == lang}
        whole = Counter({t: sum(c[t] for c in own.values()) for t in kept})

        def prices(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        price, usual = {s: prices(c) for s, c in own.items()}, prices(whole)
        for s, p in price.items():
            pairs = sorted((-sum(abs(p[t] - q[t]) for t in kept), o.encode()) for o, q in price.items() if o != s)
            terms = sorted((usual[t] - p[t], t.encode()) for t in kept if own[s][t] and p[t] > usual[t])[:50]
            want |= {(lang, s, part, item.decode(), -v, k + 1) for part, found in (("pair", pairs), ("term", terms)) for k, (v, item) in enumerate(found)}
    got = [tuple(r) for r in jobs.document_source_divergence(spark, odd_dir).collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("block_words", [lexical_search.BLOCK_WORDS, 300])
def test_lexical_search_equals_its_definition(spark, odd_dir, rows_of, monkeypatch, block_words):
    monkeypatch.setattr(lexical_search, "BLOCK_WORDS", block_words)
    found = lambda text: Counter(x.translate(LOWER) for x in LETTERS_AND_DIGITS.findall(text or ""))
    documents = [(r["doc_id"], c, sum(c.values())) for r in rows_of("documents") if (c := found(r["text"]))]
    spread, length, n = Counter(t for _, c, _ in documents for t in c), sum(x for *_, x in documents), len(documents)
    items = defaultdict(set)
    for row in rows_of("benchmark"):
        items[row["item_id"]] |= set(found(row["text"]))
    want = []
    for item, terms in items.items():
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * spread[t] + 1))) for t in terms}
        scores = []
        for doc, c, size in documents:
            norm = 50 + 50 * size * n // length
            score = sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * norm)) for t, w in weights.items() if t in c)
            scores += [(-score, doc)] * (score > 0)
        want += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:50])]
    assert sorted(map(tuple, jobs.benchmark_lexical_search(spark, odd_dir).collect())) == sorted(want)


def test_queries_share_sums_of_common_words():
    queries = [{b"a", b"b", b"c", b"x"}, {b"a", b"b", b"c", b"y"}, {b"a", b"b", b"c"}, set(), {b"z"}]
    shared = lexical_search.SharedSums(queries)
    values = lexical_search.np.array([[ord(w)] for w in shared.words])
    assert shared.sums(values)[:, 0].tolist() == [sum(map(ord, map(bytes.decode, q))) for q in queries]
    assert shared.size - len(shared.words) == 2  # a + b and that + c, for all three queries


def test_toxicity_ranks_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = {r["doc_id"]: r["toxic"] for r in pq.read_table(os.path.join(folder, "labels.parquet")).to_pylist()}
    rows = jobs.document_toxicity(spark, folder).collect()
    assert len(rows) == pq.read_table(os.path.join(folder, "documents.parquet"), columns=["doc_id"]).num_rows
    assert all(r.held_out == held_out(r.doc_id, 4, 2) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    known = [(r.score, labels[r.doc_id], r.predicted) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert ranking_quality(*list(zip(*known))[:2]) > 0.93
    clean = [p for _, toxic, p in known if not toxic]
    assert sum(clean) < 0.03 * len(clean)
