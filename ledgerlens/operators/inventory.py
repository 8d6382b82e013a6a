"""Inventory reports: monthly rollup, value and slow-moving flags, latest-month views.

The flags compare every rollup row with two thresholds taken from the latest
month.  The thresholds are one-row aggregates joined back with a broadcast
nested-loop join: the broadcast side is exactly one row whatever the data size.
The exact percentile gathers the latest month's rollup rows (one per company,
line and warehouse, not per stock line) into one aggregation buffer, which is
bounded by the number of groups in one month; ``approx_inventory_thresholds``
gives a fixed-memory sketch for rollups too large for that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.sales import SUM4, SUM8, asc, dsum

ROLLUP_KEYS = ("company", "month", "product_family", "product_line", "warehouse")

HIGH_VALUE_PERCENTILE = 0.8
SLOW_MOVING_PERCENTILE = 0.2


def monthly_inventory_rollup(fact_inventory: DataFrame) -> DataFrame:
    """Monthly quantity and value per company, product line and warehouse, with problem-line counts."""
    return (
        fact_inventory.where(F.col("month").isNotNull())
        .groupBy(*ROLLUP_KEYS)
        .agg(
            dsum("on_hand_qty", SUM4).alias("on_hand_qty"),
            dsum("inventory_value_idr", SUM8).alias("inventory_value_idr"),
            F.avg(F.col("map_cost").cast("double")).alias("avg_map_cost"),
            F.count_distinct("item_code").alias("item_count"),
            F.count_if(F.col("is_negative_inventory")).alias("negative_inventory_lines"),
            F.count_if(F.col("is_zero_inventory")).alias("zero_inventory_lines"),
            F.count_if(F.col("is_negative_value")).alias("negative_value_lines"),
        )
    )


def _sorted_rollup(df: DataFrame) -> DataFrame:
    return df.orderBy(*asc("company", "month", "product_line", "warehouse", "product_family"))


def latest_month_thresholds(rollup: DataFrame, high_p: float = HIGH_VALUE_PERCENTILE,
                            slow_p: float = SLOW_MOVING_PERCENTILE) -> DataFrame:
    """One row: the latest month and the interpolated value and quantity percentiles over it."""
    latest = rollup.agg(F.max("month").alias("latest_month"))
    in_latest = rollup.join(F.broadcast(latest), F.col("month") == F.col("latest_month"), "inner")
    return in_latest.groupBy("latest_month").agg(
        F.percentile(F.col("inventory_value_idr").cast("double"), F.lit(high_p)).alias("high_value_threshold"),
        F.percentile(F.col("on_hand_qty").cast("double"), F.lit(slow_p)).alias("slow_moving_threshold"),
    )


def monthly_inventory_summary(fact_inventory: DataFrame, high_p: float = HIGH_VALUE_PERCENTILE,
                              slow_p: float = SLOW_MOVING_PERCENTILE) -> DataFrame:
    """The rollup with high-value and slow-moving flags from latest-month percentiles.

    High value is ``value >= H`` on every month; slow moving is high value with
    ``quantity <= L`` on latest-month rows only.  A null threshold or value gives false.
    """
    rollup = monthly_inventory_rollup(fact_inventory)
    thresholds = latest_month_thresholds(rollup, high_p, slow_p)
    joined = rollup.crossJoin(F.broadcast(thresholds))
    value = F.col("inventory_value_idr").cast("double")
    high = F.coalesce(value >= F.col("high_value_threshold"), F.lit(False))
    slow = F.coalesce(
        high & (F.col("month") == F.col("latest_month"))
        & (F.col("on_hand_qty").cast("double") <= F.col("slow_moving_threshold")),
        F.lit(False),
    )
    out = joined.select(
        *[F.col(c) for c in rollup.columns],
        high.alias("is_high_value_inventory"),
        slow.alias("is_slow_moving_indicator"),
    )
    return _sorted_rollup(out)


def sorted_inventory_rollup(fact_inventory: DataFrame) -> DataFrame:
    return _sorted_rollup(monthly_inventory_rollup(fact_inventory))


def inventory_value_by_product_line(fact_inventory: DataFrame) -> DataFrame:
    """Stock value per product line in the latest month, across companies and warehouses."""
    dated = fact_inventory.where(F.col("month").isNotNull())
    latest = dated.agg(F.max("month").alias("latest_month"))
    return (
        dated.join(F.broadcast(latest), F.col("month") == F.col("latest_month"), "inner")
        .groupBy("product_line")
        .agg(dsum("inventory_value_idr", SUM8).alias("inventory_value_idr"))
        .orderBy(F.col("inventory_value_idr").desc_nulls_last(), F.col("product_line").asc_nulls_last())
    )


def top_inventory_lines(value_by_line: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` product lines holding the most stock value in the latest month."""
    return value_by_line.orderBy(F.col("inventory_value_idr").desc_nulls_last(),
                                 F.col("product_line").asc_nulls_last()).limit(n)


def top_inventory_positions(summary: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-value rollup rows of any month."""
    return summary.orderBy(F.col("inventory_value_idr").desc_nulls_last(),
                           *asc("company", "month", "product_family", "product_line", "warehouse")).limit(n)


def approx_inventory_thresholds(fact_inventory: DataFrame, high_p: float = HIGH_VALUE_PERCENTILE,
                                slow_p: float = SLOW_MOVING_PERCENTILE, accuracy: int = 10000) -> DataFrame:
    """Latest-month thresholds from a fixed-memory quantile sketch.

    ``percentile_approx`` returns a value present in the data whose rank is within
    ``1/accuracy`` of n of the target, so the default is well inside a 1% rank
    error while each task holds a bounded sketch instead of all values.
    """
    rollup = monthly_inventory_rollup(fact_inventory)
    latest = rollup.agg(F.max("month").alias("latest_month"))
    in_latest = rollup.join(F.broadcast(latest), F.col("month") == F.col("latest_month"), "inner")
    stats = in_latest.groupBy("latest_month").agg(
        F.count(F.lit(1)).alias("latest_month_rows"),
        F.percentile_approx(F.col("inventory_value_idr").cast("double"), F.lit(high_p), F.lit(accuracy))
        .alias("high_value_threshold"),
        F.percentile_approx(F.col("on_hand_qty").cast("double"), F.lit(slow_p), F.lit(accuracy))
        .alias("slow_moving_threshold"),
    )
    # One row even when no month is present.
    return latest.join(stats, "latest_month", "left").select(
        "latest_month",
        F.coalesce(F.col("latest_month_rows"), F.lit(0)).cast("long").alias("latest_month_rows"),
        F.col("high_value_threshold").cast("double"),
        F.col("slow_moving_threshold").cast("double"),
    )
