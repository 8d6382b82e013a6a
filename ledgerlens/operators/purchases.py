"""Purchasing reports: supplier delivery performance, price trends, late deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.sales import asc, dsum

SUPPLIER_KEYS = ("company", "card_name", "product_family", "product_line")


def purchase_supplier_product(fact_purchases: DataFrame) -> DataFrame:
    """Quantity, unweighted mean price and delivery performance per supplier and product line."""
    return (
        fact_purchases.groupBy(*SUPPLIER_KEYS)
        .agg(
            dsum("quantity").alias("purchase_quantity"),
            F.avg(F.col("price_usd").cast("double")).alias("avg_purchase_price_usd"),
            F.count(F.lit(1)).alias("po_lines"),
            F.count_if(F.col("has_actual_delivery_date")).alias("delivery_metric_records"),
            F.avg(F.col("purchase_lead_time_days").cast("double")).alias("avg_lead_time_days"),
            F.avg(F.col("delivery_delay_days").cast("double")).alias("avg_delivery_delay_days"),
            F.count_if(F.col("is_late_delivery")).alias("late_delivery_count"),
        )
        .orderBy(F.col("company").asc_nulls_last(), F.col("late_delivery_count").desc(),
                 F.col("purchase_quantity").desc(), *asc("card_name", "product_family", "product_line"))
    )


def purchase_price_trend(fact_purchases: DataFrame) -> DataFrame:
    """Monthly purchase volume and unweighted mean unit price per company and product line."""
    return (
        fact_purchases.where(F.col("month").isNotNull())
        .groupBy("company", "month", "product_family", "product_line")
        .agg(
            dsum("quantity").alias("purchase_quantity"),
            F.avg(F.col("price_usd").cast("double")).alias("avg_purchase_price_usd"),
            F.count(F.lit(1)).alias("po_lines"),
        )
        .orderBy(*asc("company", "product_line", "month", "product_family"))
    )


def late_delivery_categories(fact_purchases: DataFrame) -> DataFrame:
    """Count, mean and worst delay of late lines per supplier and product line."""
    return (
        fact_purchases.where(F.col("is_late_delivery"))
        .groupBy(*SUPPLIER_KEYS)
        .agg(
            F.count(F.lit(1)).alias("late_delivery_count"),
            F.avg(F.col("delivery_delay_days").cast("double")).alias("avg_delay_days"),
            F.max("delivery_delay_days").cast("int").alias("max_delay_days"),
        )
        .orderBy(F.col("company").asc_nulls_last(), F.col("late_delivery_count").desc(),
                 F.col("avg_delay_days").desc_nulls_last(), *asc("card_name", "product_family", "product_line"))
    )
