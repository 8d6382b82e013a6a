"""Product hierarchy and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_FAMILY = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def product_family(category: Column | str, group: Column | str) -> Column:
    """Family is the item category, else the item group, else ``Unknown``."""
    return F.coalesce(_col(category), _col(group), F.lit(UNKNOWN_FAMILY))


def product_line(parent_name: Column | str, family: Column) -> Column:
    """Line is the parent product name, else the family."""
    return F.coalesce(_col(parent_name), family)


def month_start(c: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(c).cast("date"), "month")
