"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

Each document becomes the set of its distinct word shingles.  Documents with equal sets form
one class, so exact copies cost one comparison in all.  The minima of many hash functions are banded into
buckets, which hold the pairs worth comparing; the two low bits of every minimum are packed
into a signature whose differing bits, corrected for chance agreement, estimate the similarity of such a pair.
Pairs that may reach the threshold are then confirmed on the full sets.

A bucket can hold very many near copies of one text.  So its classes are first linked to its hub, the
member that shares buckets with most others.  What stays apart after that is compared with
all others that share rare shingles with it.  No link that would join two groups is lost, and
pairs inside a group that is already joined are never made.

Edge cases: a null or empty text, or one without words, has an empty set and is alone; a
text with fewer words than a shingle is one shingle; repeated rows are copies of each
other; a document without an id takes part, but never names a group that has ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.storage import stored
from ledgerlens.llm.words import WHITE_SPACE, mixed, small_slices, utf8, word_hashes

BAND_ROWS = 5
#: Chance that no band holds a pair that is just similar enough.
MISSED = 1e-7
LOW_BITS = 2
LANES = 64 // LOW_BITS


def n_bands(percent: int) -> int:
    return max(1, math.ceil(math.log(MISSED) / math.log1p(-min(0.999, (percent / 100) ** BAND_ROWS))))


def shingle_sets(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row's ``text``."""
    raw, rows = utf8(batch.column("text"))
    words, begins, _ = word_hashes(raw, rows, WHITE_SPACE)
    at = np.searchsorted(begins, rows)
    for low, high in zip(at[:-1], at[1:]):
        own = words[low:high]
        n = max(1, len(own) - width + 1) if len(own) else 0
        value = np.full(n, min(width, len(own)), np.uint64)
        for k in range(min(width, len(own))):
            value = mixed(value * np.uint64(31) + own[k : k + n])
        yield np.unique(value)


def _profiles(width: int, bands: int):
    factors = np.random.default_rng(11).integers(0, 2**31, bands * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text"):
            sizes, keys, minima = [], [], np.zeros((batch.num_rows, len(factors)), np.uint32)
            for i, own in enumerate(shingle_sets(batch, width)):
                sizes.append(len(own))
                keys.append((mixed(own).sum(dtype=np.uint64), mixed(own ^ np.uint64(0x5555)).sum(dtype=np.uint64)))
                if len(own):
                    short = (own >> np.uint64(32)).astype(np.uint32)
                    minima[i] = reduce(np.minimum, ((factors[:, None] * short[k : k + 2048]).min(1) for k in range(0, len(short), 2048)))
            key = np.array(keys, np.uint64).view(np.int64)
            band = np.broadcast_to(np.arange(bands, dtype=np.uint64), (batch.num_rows, bands))
            for k in range(BAND_ROWS):
                band = mixed(band * np.uint64(31) + minima[:, k::BAND_ROWS])
            low = np.zeros((batch.num_rows, -(-len(factors) // LANES) * LANES), np.uint64)
            low[:, : len(factors)] = minima & (2**LOW_BITS - 1)
            packed = np.bitwise_or.reduce(low.reshape(batch.num_rows, -1, LANES) << np.arange(0, 64, LOW_BITS, dtype=np.uint64), 2)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(key[:, 0]), pa.array(key[:, 1]),
                *(pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.astype(np.uint64).view(np.int64).ravel()) for x in (band, packed)),
            ], ["doc_id", "text_key", "n_shingles", "set_1", "set_2", "bands", "packed"])

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text"):
            sets = list(shingle_sets(batch, width))
            at = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.ListArray.from_arrays(at, np.concatenate(sets).view(np.int64))], ["node", "shingles"])

    return run


def _estimate(a: str, b: str, hashes: int) -> Column:
    """Similarity of two signatures from the bits that differ, corrected for lanes that agree by chance."""
    low = 0x5555555555555555
    differs = reduce(lambda x, y: x + y, (
        F.bit_count((x := F.col(a)[k].bitwiseXOR(F.col(b)[k])).bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(low)))
        for k in range(-(-hashes // LANES))))
    chance = 2.0**-LOW_BITS
    return (1 - differs / hashes - chance) / (1 - chance)


def _texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_key"))


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The group of near duplicates of every row.

    Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``
    hundredths.  Returns ``doc_id``, ``text_key`` (a hash of the text), ``n_shingles``,
    ``component_id`` (the smallest id that links reach, the row's own included) and
    ``first`` (true for the rows of the group's first document: smallest id, then smallest text hash).
    """
    bands = n_bands(percent)
    hashes = bands * BAND_ROWS
    texts = _texts(documents, id_column, text_column)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    profile = stored(texts.mapInArrow(_profiles(width, bands), f"doc_id {id_type}, text_key long, n_shingles long, set_1 long, set_2 long, bands array<long>, packed array<long>"))
    classes = stored(
        profile.where("n_shingles > 0").groupBy("set_1", "set_2")
        .agg(F.min(F.struct("doc_id", "text_key")).alias("own"), F.min("doc_id").alias("least_id"), F.first("bands").alias("bands"), F.first("packed").alias("packed"))
        .withColumn("node", F.monotonically_increasing_id()))

    buckets = classes.select("node", F.explode("bands").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(buckets.join(sizes, "bucket"))
    met = shared.groupBy("node").agg(F.sum("n").alias("met"))
    hubs = shared.join(met, "node").groupBy("bucket").agg(F.max_by("node", F.struct("met", "node")).alias("hub"))

    needed = shared.select("node").distinct().join(classes, "node").select("node", "own.*")
    sets = stored(
        texts.alias("t").join(needed.alias("n"), F.col("t.doc_id").eqNullSafe(F.col("n.doc_id")) & F.col("t.text_key").eqNullSafe(F.col("n.text_key")))
        .select("node", "text").mapInArrow(_sets(width), "node long, shingles array<long>").dropDuplicates(["node"]))
    signatures = classes.select("node", "packed")
    # Five standard deviations below the threshold, so that the estimate drops no pair that the full sets would confirm.
    agree = 0.25 + 0.75 * percent / 100
    least = percent / 100 - 5 * math.sqrt(agree * (1 - agree) / hashes) / 0.75

    def side(frame: DataFrame, name: str, column: str) -> DataFrame:
        return frame.select(F.col("node").alias(name), F.col(column).alias(f"{column}_{name}"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b, ...) that are similar enough by their full sets."""
        both = F.size(F.array_intersect("shingles_a", "shingles_b"))
        return (pairs.join(side(sets, "a", "shingles"), "a").join(side(sets, "b", "shingles"), "b")
                .where(100 * both >= percent * (F.size("shingles_a") + F.size("shingles_b") - both)).select(pairs.columns))

    spokes = shared.join(hubs, "bucket").where("node <> hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    spokes = spokes.join(side(signatures, "a", "packed"), "a").join(side(signatures, "b", "packed"), "b")
    groups = stored(connected_components(confirmed(spokes.where(_estimate("packed_a", "packed_b", hashes) >= least).select("a", "b"))))

    # Buckets whose classes are not all in one group yet, with each bucket's largest group.
    rows = shared.join(groups, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    main = (rows.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket")
            .agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("groups")).where("groups > 1").select("bucket", "main"))
    open_nodes = rows.join(main, "bucket").groupBy("node", "component").agg(F.max(F.col("component") != F.col("main")).alias("minor"))

    # What is still apart is compared by rare shingles. With each set in order from the rarest shingle on, the first one that two
    # sets share bounds their intersection by what follows it, so a set that differs much from all others meets hardly any.
    shingles = stored(sets.join(open_nodes, "node").select("node", "component", "minor", F.size("shingles").alias("all"), F.explode("shingles").alias("shingle")))
    spread = shingles.groupBy("shingle").agg(F.count("*").alias("n"))
    from_rarest = Window.partitionBy("node").orderBy("n", "shingle")
    leading = (shingles.join(spread, "shingle").withColumn("place", F.row_number().over(from_rarest))
               .where((F.col("n") > 1) & (100 * (F.col("place") - 1) <= (100 - percent) * F.col("all"))).join(signatures, "node"))
    named = lambda x: ["shingle", F.col("node").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("component", "minor", "all", "place", "packed"))]
    left, right = leading.where("minor").select(*named("a")), leading.select(*named("b"))
    most = 1 + F.least(F.col("all_a") - F.col("place_a"), F.col("all_b") - F.col("place_b"))
    rest = left.join(right, (left.shingle == right.shingle) & (F.col("component_a") != F.col("component_b")) & (~F.col("minor_b") | (F.col("a") < F.col("b")))
                     & ((100 + percent) * most >= percent * (F.col("all_a") + F.col("all_b"))) & (_estimate("packed_a", "packed_b", hashes) >= least)).select("a", "b", "component_a", "component_b").distinct()
    joined = connected_components(confirmed(rest).select(F.col("component_a").alias("a"), F.col("component_b").alias("b")))

    named = classes.join(groups, "node", "left").select("set_1", "set_2", "own", "least_id", F.coalesce("component", "node").alias("node"))
    named = named.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    # Written down, so that adaptive execution can split a very large group: it doesn't beside an aggregation.
    names = stored(named.groupBy("component").agg(F.min("least_id").alias("component_id"), F.min("own").alias("head")))
    named = named.join(names, "component").select("set_1", "set_2", "component_id", "head")
    alone = profile.where("n_shingles = 0").select("doc_id", "text_key", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("first"))
    return (profile.where("n_shingles > 0").select("doc_id", "text_key", "n_shingles", "set_1", "set_2").join(named, ["set_1", "set_2"])
            .select("doc_id", "text_key", "n_shingles", "component_id", F.struct("doc_id", "text_key").eqNullSafe(F.col("head")).alias("first"))
            .unionByName(alone))


def without_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with one row kept of each group of near duplicates, its columns unchanged."""
    groups = near_duplicate_groups(documents, width, percent, id_column, text_column)
    keep = groups.where("first").select(F.struct("doc_id", "text_key").alias("_kept")).distinct()
    rows = documents.withColumn("_row", F.struct(F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("text_key")))
    return rows.join(keep, rows["_row"] == keep["_kept"], "left_semi").dropDuplicates(["_row"]).drop("_row")
