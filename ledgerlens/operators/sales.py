"""Sales and margin reports over the cleaned sales fact.

All are single ``groupBy`` aggregations: Spark combines partial sums map-side,
so the shuffle carries one row per group per task, not per line.  Ranks are
computed after aggregation, over a few rows per company.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.arith import safe_divide

SUM4 = "decimal(38,4)"
SUM8 = "decimal(38,8)"


def dsum(c: str, data_type: str = SUM4) -> Column:
    """Decimal sum that is 0, not null, when every value is null."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(data_type)


def sales_sums() -> list[Column]:
    return [
        dsum("quantity").alias("quantity_sold"),
        dsum("total_usd").alias("revenue_usd"),
        dsum("total_idr").alias("revenue_idr"),
        dsum("cogs_idr", SUM8).alias("cogs_idr"),
        dsum("gross_profit_idr", SUM8).alias("gross_profit_idr"),
    ]


def sales_ratios() -> dict[str, Column]:
    return {
        "avg_selling_price_idr": safe_divide("revenue_idr", "quantity_sold"),
        "gross_margin_pct": safe_divide("gross_profit_idr", "revenue_idr"),
    }


def asc(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def monthly_product_sales(fact_sales: DataFrame) -> DataFrame:
    """Monthly sales, cost and margin per company, family and product line (dated lines only)."""
    return (
        fact_sales.where(F.col("month").isNotNull())
        .groupBy("company", "month", "product_family", "product_line")
        .agg(*sales_sums(), F.count(F.lit(1)).alias("invoice_count"))
        .withColumns(sales_ratios())
        .orderBy(*asc("company", "month", "product_line", "product_family"))
    )


def monthly_sales_summary(fact_sales: DataFrame) -> DataFrame:
    """Monthly totals per company with distinct customers and product lines (dated lines only)."""
    agg = (
        fact_sales.where(F.col("month").isNotNull())
        .groupBy("company", "month")
        .agg(
            *sales_sums(),
            F.count_distinct("cust_name").alias("customer_count"),
            F.count_distinct("product_line").alias("product_line_count"),
            F.count(F.lit(1)).alias("invoice_line_count"),
        )
    )
    return agg.withColumns(sales_ratios()).orderBy(*asc("company", "month"))


def product_line_performance(fact_sales: DataFrame) -> DataFrame:
    """Revenue, volume and margin per product line in each company, with dense ranks.

    Undated lines count.  A null company is one rank partition.
    """
    agg = (
        fact_sales.groupBy("company", "product_family", "product_line")
        .agg(
            *sales_sums(),
            F.count_distinct("cust_name").alias("customer_count"),
            F.count_distinct("month").alias("active_months"),
        )
        .withColumns(sales_ratios())
    )
    by_company = Window.partitionBy("company")
    return (
        agg.withColumns({
            "revenue_rank": F.dense_rank().over(by_company.orderBy(F.col("revenue_idr").desc())).cast("long"),
            "quantity_rank": F.dense_rank().over(by_company.orderBy(F.col("quantity_sold").desc())).cast("long"),
        })
        .orderBy(*asc("company", "revenue_rank", "product_line", "product_family"))
    )


def customer_performance(fact_sales: DataFrame) -> DataFrame:
    """Revenue, volume and product breadth per customer in each company; undated lines count."""
    return (
        fact_sales.groupBy("company", "cust_name")
        .agg(
            dsum("total_idr").alias("revenue_idr"),
            dsum("total_usd").alias("revenue_usd"),
            dsum("quantity").alias("quantity_sold"),
            F.count_distinct("product_line").alias("product_lines"),
            F.count(F.lit(1)).alias("invoice_lines"),
        )
        .orderBy(F.col("company").asc_nulls_last(), F.col("revenue_idr").desc_nulls_last(),
                 F.col("cust_name").asc_nulls_last())
    )


def revenue_trend(monthly_summary: DataFrame) -> DataFrame:
    """IDR revenue per month across companies, for the trend chart."""
    return (
        monthly_summary.groupBy("month")
        .agg(dsum("revenue_idr").alias("revenue_idr"))
        .orderBy(F.col("month").asc_nulls_last())
    )


def top_product_lines(line_performance: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` product lines with the highest IDR revenue across companies and families."""
    return (
        line_performance.groupBy("product_line")
        .agg(dsum("revenue_idr").alias("revenue_idr"))
        .orderBy(F.col("revenue_idr").desc_nulls_last(), F.col("product_line").asc_nulls_last())
        .limit(n)
    )


def product_line_preview(line_performance: DataFrame, n: int = 10) -> DataFrame:
    """Leading rows of the product-line report in its own order."""
    return line_performance.orderBy(*asc("company", "revenue_rank", "product_line", "product_family")).limit(n)


def approx_monthly_customer_counts(fact_sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Monthly distinct customers per company from a HyperLogLog++ sketch.

    The sketch is a fixed-size buffer per group, merged map-side, so unlike an
    exact distinct count it never shuffles one row per customer.  With
    ``rsd=0.01`` the standard error is about 1%; line counts stay exact.
    """
    return (
        fact_sales.where(F.col("month").isNotNull())
        .groupBy("company", "month")
        .agg(
            F.count(F.lit(1)).alias("invoice_line_count"),
            F.approx_count_distinct("cust_name", rsd).cast("long").alias("customer_count_approx"),
        )
        .orderBy(*asc("company", "month"))
    )


def sales_period_rollup(fact_sales: DataFrame) -> DataFrame:
    """Sales totals with exact customer and product-line counts per month, quarter and year, for each company and for all together.

    The lines are added up once per company, month, customer and product line.  Each such row then counts in six periods and scopes, so a
    customer who buys in three months is one customer of the quarter.
    """
    dated = fact_sales.where(F.col("month").isNotNull())
    base = dated.groupBy("company", "month", "cust_name", "product_line").agg(
        F.sum("quantity").alias("quantity"), F.sum("total_idr").alias("total_idr"), F.sum("gross_profit_idr").alias("gross_profit_idr"), F.count("*").alias("lines"))
    periods = F.array(*(F.struct(F.lit(p).alias("period_type"), F.trunc("month", p).alias("period_start")) for p in ("month", "quarter", "year")))
    scopes = F.array(F.struct(F.lit("company").alias("scope"), F.col("company")), F.struct(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("company")))
    spread = base.withColumn("period", F.explode(periods)).withColumn("of", F.explode(scopes))
    return (
        spread.groupBy("of.scope", "of.company", "period.period_type", "period.period_start")
        .agg(dsum("quantity").alias("quantity_sold"), dsum("total_idr").alias("revenue_idr"), dsum("gross_profit_idr", SUM8).alias("gross_profit_idr"),
             F.sum("lines").alias("invoice_line_count"), F.count_distinct("cust_name").alias("customer_count"), F.count_distinct("product_line").alias("product_line_count"))
        .orderBy("scope", *asc("company"), "period_type", "period_start")
    )
