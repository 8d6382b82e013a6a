"""Corpus jobs whose results have a short exact definition, over tables with nulls, repeated rows and odd texts."""

import os
import re
from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from ledgerlens.llm import decontaminate, jobs

LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def rows_of(odd_dir):
    return lambda table: pq.read_table(os.path.join(odd_dir, f"{table}.parquet")).to_pylist()


def digest(values):
    return sha256(",".join(values).encode()).hexdigest()


@pytest.mark.parametrize("block_characters", [decontaminate.BLOCK_CHARACTERS, 3000])
def test_benchmark_overlap(spark, odd_dir, rows_of, monkeypatch, block_characters):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARACTERS", block_characters)
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    owners = defaultdict(set)
    for row in rows_of("benchmark"):
        item = words(row["text"])
        for k in range(max(1, len(item) - 9) if item else 0):
            owners[tuple(item[k : k + 10])].add(row["item_id"])
    lengths = {len(w) for w in owners}
    want = []
    for row in rows_of("documents"):
        text, hit, items = words(row["text"]), set(), set()
        for n in lengths:
            for k in range(len(text) - n + 1):
                if (found := owners.get(tuple(text[k : k + n]))) is not None:
                    hit.update(range(k, k + n))
                    items |= found - {None}
        want.append((row["doc_id"], len(text), len(hit), len(items), digest(sorted(map(str, items))), bool(hit)))
    got = jobs.document_benchmark_overlap(spark, odd_dir).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr) and any(w[2] for w in want)


def test_near_duplicate_groups(spark, odd_dir, rows_of):
    sets = {}
    for row in rows_of("documents"):
        words = re.findall(r"[^\x20\x09-\x0D]+", (row["text"] or "").translate(LOWER))
        sets[row["doc_id"]] = {tuple(words[k : k + 2]) for k in range(max(1, len(words) - 1))} if words else set()
    group = {i: i for i in sets}

    def head(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both) and head(a) != head(b):
                low, high = sorted((head(a), head(b)))
                group[high] = low
    want = sorted((i, len(s), head(i), head(i) == i) for i, s in sets.items())
    got = jobs.document_near_duplicates(spark, odd_dir).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert sorted(map(tuple, got)) == want and not all(w[3] for w in want)


def listed(kinds, found):
    """Spans as text, by start and then in the order of their kinds."""
    return digest(f"{kinds[k]}:{a}:{b}" for a, k, b in sorted(found))


def test_fixed_formats_of_secrets(spark, odd_dir, rows_of):
    assign = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    want = []
    for row in rows_of("documents"):
        text = row["text"] or ""
        found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[1]) >= 6]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        want.append((row["doc_id"], *(sum(k == n for _, k, _ in found) for n in range(3)), listed(("assign", "access", "hex"), found)))
    got = jobs.document_secrets(spark, odd_dir).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256").collect()
    assert sorted(map(tuple, got)) == sorted(want) and any(w[1] for w in want)


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_fixed_formats_of_personal_data(spark, odd_dir, rows_of):
    digits = lambda text: re.sub("[^0-9]", "", text)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 12 <= len(digits(x)) <= 19 and luhn(digits(x))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15),
    }
    want = []
    for row in rows_of("documents"):
        found = [(m.start(), k, m.end()) for k, (pattern, fits) in enumerate(rules.values()) for m in re.finditer(pattern, row["text"] or "") if fits(m[0])]
        want.append((row["doc_id"], *(sum(k == n for _, k, _ in found) for n in range(4)), listed(list(rules), found)))
    got = jobs.document_personal_data(spark, odd_dir).select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256").collect()
    assert sorted(map(tuple, got)) == sorted(want) and any(w[1] for w in want)


def test_address_rules(spark, odd_dir, rows_of):
    rules = [(verdict, *address.partition("/")[::2], address) for verdict, address in jobs.ADDRESS_RULES]
    want = []
    for row in rows_of("pages"):
        scheme, mark, rest = (row["url"] or "").partition("://")
        host = re.match("[^/?#]*", rest)[0] if mark else ""
        path = re.match("[^?#]*", rest[len(host) :])[0] if mark else ""
        host = host.translate(LOWER)
        fitting = [(len(address), address, verdict) for verdict, of, start, address in rules
                   if (host == of or host.endswith("." + of)) and path.startswith("/" + start)]
        best = max(fitting, default=(0, None, None))
        want.append((row["page_id"], host, path, best[1], best[2]))
    got = {r.page_id: r for r in jobs.page_url_verdicts(spark, odd_dir).collect()}
    assert len(got) == len(want) and any(w[3] for w in want)
    for page, host, path, rule, verdict in want:
        row = got[page]
        assert (row.host, row.path, row.rule) == (host, path, rule) and row.verdict in ((verdict,) if verdict else ("allow", "block"))
