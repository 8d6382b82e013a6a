"""Exact top-k search by inner product with no-random-access aggregation over sorted lists.

Every dimension is a list of the vectors sorted by that component.  A query reads a list from its best end:
from the top for a positive weight, from the bottom for a negative one.  After each depth, what has been read bounds every
vector's score from below and above: an unread component is no better than the last one read and no worse than the
list's other end.  A query stops when no more vectors can reach its k-th best lower bound than are worth scoring;
only these are scored exactly.

Vectors and queries are dealt into blocks of bounded size and every query block meets every
vector block, so no task and no broadcast grows with the table.  The best of each block are merged at the end.

Edge cases: vectors that are null, empty or hold a null or non-finite component, and rows without an id, take no part; a
repeated row counts once; vectors meet only queries with as many components; equal scores go to the smaller id.
Scores are exact as long as they fit a 64-bit integer.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VECTOR_BLOCK = 8192
QUERY_BLOCK = 2048
DEPTHS = (0.3, 0.6)
AT_ONCE = 256


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def bounds(queries: np.ndarray, vectors: np.ndarray, highest: np.ndarray, lowest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper score bounds once each list is read down to ``highest`` from its top and up to ``lowest`` from its bottom."""
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    worst_up, worst_down = vectors.min(0), vectors.max(0)
    least = up @ np.where(vectors >= highest, vectors, worst_up).T + down @ np.where(vectors <= lowest, vectors, worst_down).T
    most = up @ np.maximum(vectors, highest).T + down @ np.minimum(vectors, lowest).T
    return least, most


def block_top_k(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query number, vector number, score) of each query's k best vectors of another id."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    kind = np.float32 if largest < 2**22 else np.float64
    slack = largest * 1e-9 if largest >= 2**52 else 0
    lists = np.sort(vectors, 0).astype(kind)
    plain = vectors.astype(kind)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    n = len(vectors)
    keep = min(k + 1, n)  # the query's own row may be among them
    for first in range(0, len(queries), AT_ONCE):
        waiting = np.arange(first, min(first + AT_ONCE, len(queries)))
        for depth in (*DEPTHS, 1.0):
            if not len(waiting):
                break
            read = min(n - 1, int(depth * n))
            own = queries[waiting].astype(kind)
            if depth == 1:
                least = most = own @ plain.T
            else:
                least, most = bounds(own, plain, lists[n - 1 - read], lists[read])
            bar = np.partition(least, n - keep, 1)[:, n - keep]
            may = most >= bar[:, None] - 2 * slack
            ready = (may.sum(1) <= max(8 * keep, n // 64)) | (depth == 1)
            for q, row in zip(waiting[ready], may[ready]):
                at = np.flatnonzero(row)
                at = at[ids[at] != query_ids[q]]
                score = vectors[at] @ queries[q]
                best = np.lexsort((ids[at], -score))[:k]
                found.append((np.full(len(best), q), at[best], score[best]))
            waiting = waiting[~ready]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def _search(left: pa.Table, right: pa.Table, k: int) -> pa.Table:
    names = ["query_id", "query_key", "vec_id", "score"]
    if not left.num_rows or not right.num_rows:
        return pa.table([pa.array([], pa.int64())] * 4, names)
    ids, query_ids = (x.column("vec_id").to_numpy() for x in (right, left))
    q, v, score = block_top_k(_matrix(left.column("vector")), query_ids, _matrix(right.column("vector")), ids, k)
    return pa.table([query_ids[q], left.column("query_key").to_numpy()[q], ids[v], score], names)


def top_inner_products(vectors: DataFrame, query_step: int = 20, k: int = 20, scale: int = 64, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows of highest inner product for every row whose id is divisible by ``query_step``.

    Components become ``floor(scale * x)``.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("raw"))
    finite = F.forall("raw", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (rows.where(F.col("vec_id").isNotNull() & (F.size("raw") > 0) & finite)
            .select("vec_id", F.transform("raw", lambda x: F.floor(scale * x.cast("double"))).alias("vector")).distinct())
    n = rows.count()
    vector_blocks, query_blocks = max(1, -(-n // VECTOR_BLOCK)), max(1, -(-n // QUERY_BLOCK // query_step))
    key = F.xxhash64("vec_id", "vector")
    blocks = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    size = F.size("vector").alias("size")
    queries = (rows.where(F.col("vec_id") % query_step == 0)
               .select("vec_id", "vector", key.alias("query_key"), size, F.pmod(key, F.lit(query_blocks)).alias("query_block"), blocks(vector_blocks).alias("vector_block")))
    candidates = rows.select("vec_id", "vector", size, F.pmod(key, F.lit(vector_blocks)).alias("vector_block"), blocks(query_blocks).alias("query_block"))
    by = ["size", "query_block", "vector_block"]
    search = partial(_search, k=k)

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        return search(left, right)

    best = queries.groupBy(*by).cogroup(candidates.groupBy(*by)).applyInArrow(meet, "query_id long, query_key long, vec_id long, score long")
    order = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
