"""Header normalization: raw export headers to snake_case column names."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

# Fixed renames applied after snake-casing: acronyms that do not split and the
# exports' own misspelling of "outstanding".
HEADER_RENAMES = {
    "avgcost": "avg_cost",
    "mapcost": "map_cost",
    "ponumber": "po_number",
    "oustanding": "outstanding",
}

_CAMEL_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")
_NON_ALNUM_RUN = re.compile(r"[^A-Za-z0-9]+")


class HeaderCollisionError(ValueError):
    """Two headers of one table normalize to the same column name."""


def to_snake_case(header: str) -> str:
    """``PriceUSD`` -> ``price_usd``, ``PaymentDate.1`` -> ``payment_date_1``.

    An underscore goes between a lower-case letter or digit and a following
    capital; each run of other characters becomes one underscore; outer
    underscores are stripped and the result is lower-cased.  Runs of capitals
    do not split, so ``MAPCost`` gives ``mapcost`` before the fixed renames.
    """
    name = _CAMEL_BOUNDARY.sub("_", str(header))
    name = _NON_ALNUM_RUN.sub("_", name).strip("_").lower()
    return name


def column_name(header: str) -> str:
    """Snake case plus the fixed renames."""
    name = to_snake_case(header)
    return HEADER_RENAMES.get(name, name)


def header_mapping(headers: list[str], table: str = "") -> list[tuple[str, str]]:
    """Pair every header with its column name; raise if two collide."""
    pairs = [(h, column_name(h)) for h in headers]
    seen: dict[str, str] = {}
    for raw, name in pairs:
        if name in seen:
            where = f" in {table}" if table else ""
            raise HeaderCollisionError(f"headers {seen[name]!r} and {raw!r}{where} both map to {name!r}")
        seen[name] = raw
    return pairs


def standardize_columns(df: DataFrame, table: str = "") -> DataFrame:
    """Rename every column to its normalized name (``toDF`` copes with dotted headers)."""
    return df.toDF(*[name for _, name in header_mapping(df.columns, table)])
