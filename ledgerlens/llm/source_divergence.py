"""How far the sources of each language lie apart in their word use, and which words set each source apart.

Every term that enough documents of a language hold gets a price in each source: its smoothed share of the source's terms, in billionths.
The distance of two sources is the sum over all terms of the difference of their prices.  A price depends only on how often the source has
the term, so terms are laid out as a matrix with an indicator column for each source and count level.  The product of one source's
columns with another's is their joint table: how many terms have each pair of levels.  Pricing the tables gives the distances; all
arithmetic is in whole numbers.

Terms are counted within each task before they are shuffled, so frequent terms and large sources cost no more than others.  The matrix
comes in slices of terms, and its columns in groups of sources; each slice and pair of groups is a product of its own whose size is bounded.

Edge cases: null texts, languages and sources count as empty; a source without terms is priced as one that has none of them; repeated
rows count as often as they occur; equal values are ranked by the item's bytes; an empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.llm.terms import LETTERS, terms, utf8_text
from ledgerlens.llm.words import small_slices

#: Terms that a task counts before it passes them on.
HELD_TERMS = 1 << 17
#: Terms and sources of one matrix product, about.
SLICE_TERMS, SLICE_SOURCES = 1024, 128
#: Indicator columns of one multiplication, at which a slice is cut further.
MOST_COLUMNS = 1024
UNIT, SMOOTHING = 1_000_000_000, 5

PRICES = "lang string, source string, other string, value long"


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term in a task's part of a source; the row without a term stands for the source."""
    counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
    spread: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), own in counts.items():
            n, documents = len(own), spread[lang, source]
            columns = [pa.array([x] * (n + 1), pa.string()) for x in (lang, source)]
            names = pa.array([*own, None], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*columns, names, pa.array([*own.values(), 0], pa.int64()), pa.array([*map(documents.get, own), 0], pa.int64())],
                                             ["lang", "source", "term", "count", "documents"])
        counts.clear()
        spread.clear()

    for batch in small_slices(batches, "text"):
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            own = terms(text, LETTERS)
            counts[lang, source].update(own)
            spread[lang, source].update(set(own))
        if sum(map(len, counts.values())) >= HELD_TERMS:
            yield from counted()
    yield from counted()


def _price(count: str | Column, total: str, kept: str) -> Column:
    """A term's smoothed share of all terms in billionths, rounded down, plus one."""
    count = F.col(count) if isinstance(count, str) else count
    share = F.lit(UNIT).cast("decimal(10,0)") * (count + SMOOTHING).cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", share, (F.col(total) + SMOOTHING * F.col(kept)).cast("decimal(20,0)"))


def _slice_distances(key: tuple, table: pa.Table) -> pa.Table:
    """Distances of the sources of two groups over one slice of terms, from joint tables of their levels."""
    lang, low, high, part = (x.as_py() for x in key)
    table = table.combine_chunks()
    number, price = table["number"].to_numpy(), table["price"].to_numpy()
    sources = table["source"].combine_chunks().dictionary_encode()
    source, names = sources.indices.to_numpy(), sources.dictionary
    term = table["term"].combine_chunks().dictionary_encode().indices
    absent = np.asarray(term.is_null())
    term = term.fill_null(0).to_numpy()
    base, group = np.zeros(len(names), np.int64), np.zeros(len(names), np.int64)
    base[source[absent]], group[source] = price[absent], number
    left, right = np.flatnonzero(group == low), np.flatnonzero(group == high)
    apart = np.abs(base[left][:, None] - base[right])
    total = apart * (table["kept"][0].as_py() if part == 0 else 0)
    if not absent.all():
        prices = np.tile(base, (int(term.max()) + 1, 1))
        prices[term[~absent], source[~absent]] = price[~absent]
        prices = prices[np.argsort(prices.sum(1))]  # terms with equal levels meet
        begin = 0
        while begin < len(prices):
            size = len(prices) - begin
            while True:
                sides = [_indicators(prices[begin : begin + size, x]) for x in (left, right)]
                if size == 1 or max(x[0].shape[1] for x in sides) <= MOST_COLUMNS:
                    break
                size = (size + 1) // 2
            (x, level, at), (y, other, to) = sides
            joint = (x.T @ y).astype(np.int64)
            by_source = np.add.reduceat(np.add.reduceat(joint * np.abs(level[:, None] - other), at, 0), to, 1)
            total += by_source - size * apart
            begin += size
    a, b = (x.ravel() for x in np.meshgrid(left, right, indexing="ij"))
    value = total.ravel()
    if low != high:
        a, b, value = np.concatenate([a, b]), np.concatenate([b, a]), np.tile(value, 2)
    other = a != b
    return pa.table({"lang": pa.array([lang] * int(other.sum()), pa.string()), "source": names.take(pa.array(a[other])), "other": names.take(pa.array(b[other])), "value": value[other]})


def _indicators(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For terms by sources: the indicator matrix of (source, price), each column's price, and where each source's columns begin."""
    columns, prices_of, begins, n = [], [], [], 0
    for own in prices.T:
        levels, at = np.unique(own, return_inverse=True)
        columns.append(at + n)
        prices_of.append(levels)
        begins.append(n)
        n += len(levels)
    x = np.zeros((len(prices), n), np.float32)
    x[np.arange(len(prices))[:, None], np.stack(columns, 1)] = 1
    return x, np.concatenate(prices_of), np.array(begins)


def source_divergence(documents: DataFrame, least_documents: int = 30, most_terms: int = 50, lang_column: str = "lang", source_column: str = "source",
                      text_column: str = "text") -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: every source's distance to each other one, and its most typical terms.

    Part ``pair`` has the other sources of the language, farthest first.  Part ``term`` has the ``most_terms`` terms whose price in the source exceeds
    that in the whole language by most.  Terms of fewer than ``least_documents`` documents of a language are left out.
    """
    texts = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for n, c in (("lang", lang_column), ("source", source_column))),
                             utf8_text(text_column).alias("text"))
    partial = texts.mapInArrow(_term_counts, "lang string, source string, term string, count long, documents long")
    # One exchange by term serves the sums of a source and of its language.
    by_term = Window.partitionBy("lang", "term")
    counted = (partial.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
               .withColumns({"lang_count": F.sum("count").over(by_term), "documents": F.sum("documents").over(by_term)}))
    counted = stored(counted.where((F.col("documents") >= least_documents) | F.col("term").isNull()).drop("documents"))
    langs = counted.groupBy("lang").agg(F.count_distinct("term").alias("kept"), F.sum("count").alias("lang_total"), F.count_if(F.col("term").isNull()).alias("sources"))
    groups = counted.groupBy("lang", "source").agg(F.sum("count").alias("total")).join(langs, "lang")
    priced = counted.join(groups, ["lang", "source"]).withColumns({
        # Without any term in the language there is nothing to price.
        "price": F.when(F.col("kept") > 0, _price("count", "total", "kept")).otherwise(0),
        "lang_price": F.when(F.col("term").isNotNull(), _price("lang_count", "lang_total", "kept"))})

    over = F.col("price") - F.col("lang_price")
    typical = priced.where(F.col("term").isNotNull() & (over > 0)).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), over.alias("value"))

    n_slices = F.greatest(F.lit(1), F.ceil(F.col("kept") / SLICE_TERMS))
    n_numbers = F.ceil(F.col("sources") / SLICE_SOURCES)
    # A source's price of terms that it lacks goes to every slice.
    slices = F.when(F.col("term").isNull(), F.sequence(F.lit(0), (n_slices - 1).cast("int"))).otherwise(F.array(F.pmod(F.xxhash64("term"), n_slices).cast("int")))
    dealt = (priced.select("lang", "source", "term", "price", "kept", F.pmod(F.xxhash64("source"), n_numbers).cast("int").alias("number"),
                           F.sequence(F.lit(0), (n_numbers - 1).cast("int")).alias("numbers"), F.explode(slices).alias("slice"))
             .withColumn("with", F.explode("numbers")).withColumns({"low": F.least("number", "with"), "high": F.greatest("number", "with")}).drop("numbers", "with"))
    distances = dealt.groupBy("lang", "low", "high", "slice").applyInArrow(_slice_distances, PRICES)
    pairs = distances.groupBy("lang", "source", "other").agg(F.sum("value").alias("value")).select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")

    by_value = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(by_value))
    return ranked(pairs).unionByName(ranked(typical).where(F.col("rank") <= most_terms))
