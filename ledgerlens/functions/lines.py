"""Recognizing a parsed export line that was seen before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_hash(columns: Sequence[str]) -> list[Column]:
    """Two hashes, ``a`` and ``b``, of a parsed line that collide independently; nulls are told apart by their places."""
    nulls = F.concat(*(F.when(F.isnull(c), "1").otherwise("0") for c in columns))
    return [F.xxhash64(F.lit(salt), nulls, *columns).alias(salt) for salt in ("a", "b")]
