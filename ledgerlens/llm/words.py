"""Words of whole Arrow text columns as numpy arrays: positions and 64-bit hashes, without a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlens.llm.worker_cache import kept_in_worker

#: Bytes that separate words in ``[^\x20\x09-\x0D]+``.
WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: Bytes that separate words of ASCII letters, digits and anything beyond ASCII.
PUNCTUATION = np.array([b < 0x30 or 0x3A <= b <= 0x60 or 0x7B <= b <= 0x7F for b in range(256)])
#: Bytes with A-Z in lower case.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

BLOCK_BYTES = 1 << 18
_PRIME = 0x9E3779B97F4A7C15
_BYTE_KEYS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each row begins (one more entry than rows); null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def small_slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about ``most`` bytes of the column, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        at = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        begin = 0
        while begin < batch.num_rows:
            before = at[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(at, before + most, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.multiply.accumulate(np.full(n, x, np.uint64)) for x in (_PRIME, pow(_PRIME, -1, 1 << 64)))


def word_hashes(raw: np.ndarray, rows: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's 64-bit hash, first byte and end, with A-Z in lower case.

    The hash is a keyed polynomial taken from running sums over the bytes; blocks are
    cut between words, so memory does not grow with the length of a text.
    """
    hashes, begins, ends = [], [], []
    powers, inverse = kept_in_worker(_powers, BLOCK_BYTES)
    low = 0
    while low < len(raw):
        high = min(len(raw), low + BLOCK_BYTES)
        if high < len(raw):
            gaps = np.flatnonzero(separator[LOWER[raw[low:high]]])
            row = rows[np.searchsorted(rows, high, "right") - 1]
            cut = max(low + gaps[-1] + 1 if len(gaps) else 0, row)
            if cut <= low:  # one word fills the block: go on to its end
                rest = np.flatnonzero(separator[LOWER[raw[high:]]])
                cut = min(high + rest[0] if len(rest) else len(raw), rows[np.searchsorted(rows, high, "left")])
            high = int(cut)
        part = LOWER[raw[low:high]]
        if len(part) > len(powers):
            powers, inverse = _powers(len(part))
        inside = ~separator[part]
        edge = np.zeros(len(part) + 1, bool)
        own = rows[np.searchsorted(rows, low) : np.searchsorted(rows, high, "right")] - low
        edge[own] = True
        edge[[0, -1]] = True
        before, after = np.empty_like(inside), np.empty_like(inside)
        before[0], before[1:] = True, ~inside[:-1]
        after[-1], after[:-1] = True, ~inside[1:]
        begin = np.flatnonzero(inside & (before | edge[:-1]))
        end = np.flatnonzero(inside & (after | edge[1:])) + 1
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_KEYS[part] * powers[: len(part)], out=sums[1:])
        hashes.append(mixed((sums[end] - sums[begin]) * inverse[begin] + (end - begin).astype(np.uint64)))
        begins.append(begin + low)
        ends.append(end + low)
        low = high
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(begins), np.concatenate(ends)
