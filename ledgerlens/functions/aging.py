"""Aging buckets for receivables and payables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import remove_whitespace

# The five standard aging buckets, in their sort order.
BUCKETS = ("Current", "1-30", "31-60", "61-90", "90+")

# Source label spellings, as keys after lower-casing and removing spaces and
# the word "days", and the standard bucket each means.
LABEL_ALIASES = {
    "current": "Current",
    "notdue": "Current",
    "future": "Current",
    "0": "Current",
    "0-0": "Current",
    "1-30": "1-30",
    "1to30": "1-30",
    "0-30": "1-30",
    "31-60": "31-60",
    "31to60": "31-60",
    "61-90": "61-90",
    "61to90": "61-90",
    "90+": "90+",
    ">90": "90+",
    "91+": "90+",
    "91plus": "90+",
    "over90": "90+",
}

UNKNOWN_BUCKET = "Unknown"
OTHER_BUCKET_ORDER = len(BUCKETS)

# Upper bounds (inclusive) of days overdue for each bucket but the last.
BUCKET_EDGES = ((0, "Current"), (30, "1-30"), (60, "31-60"), (90, "61-90"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _alias_map() -> Column:
    pairs = []
    for key, bucket in LABEL_ALIASES.items():
        pairs.extend([F.lit(key), F.lit(bucket)])
    return F.create_map(*pairs)


def aging_label_key(label: Column | str) -> Column:
    """Lookup key of a label: lower case, no white space, no ``days``."""
    lowered = F.lower(_col(label))
    return F.replace(remove_whitespace(lowered), F.lit("days"), F.lit(""))


def normalize_aging_label(label: Column | str) -> Column:
    """Map a source label to a standard bucket; unmatched labels stay, null is ``Unknown``."""
    col = _col(label)
    mapped = F.try_element_at(_alias_map(), aging_label_key(col))
    return F.when(col.isNull(), F.lit(UNKNOWN_BUCKET)).otherwise(F.coalesce(mapped, col))


def aging_bucket(days_overdue: Column | str, fallback_label: Column | str) -> Column:
    """Bucket from days overdue; a null day count falls back to the normalized label."""
    days = _col(days_overdue)
    expr = None
    for edge, bucket in BUCKET_EDGES:
        cond = days <= F.lit(edge)
        expr = F.when(cond, F.lit(bucket)) if expr is None else expr.when(cond, F.lit(bucket))
    return F.when(days.isNull(), normalize_aging_label(fallback_label)).otherwise(expr.otherwise(F.lit(BUCKETS[-1])))


def bucket_order(bucket: Column | str) -> Column:
    """Sort key 0-4 for the standard buckets after normalizing, 5 for anything else."""
    normalized = normalize_aging_label(bucket)
    expr = None
    for i, name in enumerate(BUCKETS):
        cond = normalized == F.lit(name)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(OTHER_BUCKET_ORDER)).cast("int")
