"""Margins at what the goods last cost to buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.arith import safe_divide
from ledgerlens.operators.sales import SUM4, asc


def replacement_margin(fact_sales: DataFrame, fact_purchases: DataFrame) -> DataFrame:
    """Monthly product-line margins with each line at the item's latest purchase price on the day of sale.

    The price is the mean of the prices of the item's latest order date up to then, within the company; orders without a
    price, a date, an item or a company give none.  A line counts as priced if it has a quantity and a total as well.

    Lines are first summed by item and day, so that the search for the price before a day sees at most a few
    rows per item and day, however often the item was sold.
    """
    item, line = ["company", "item_code"], ["company", "month", "product_family", "product_line"]
    complete = F.col("quantity").isNotNull() & F.col("total_usd").isNotNull()
    sold = fact_sales.where("month is not null").groupBy(*line, "item_code", F.col("inv_date").alias("day")).agg(
        F.count("*").alias("lines"), F.count_if(complete).alias("complete_lines"),
        F.sum(F.when(complete, F.col("quantity"))).alias("quantity"), F.sum(F.when(complete, F.col("total_usd"))).alias("total_usd"))
    bought = (fact_purchases.select(*item, F.col("doc_date").alias("day"), F.col("price_usd").cast("double").alias("price")).dropna()
              .groupBy(*item, "day").agg(F.avg("price").alias("price")))
    up_to_day = Window.partitionBy(*item).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    priced = (sold.unionByName(bought, allowMissingColumns=True)
              .withColumn("price", F.last("price", ignorenulls=True).over(up_to_day)).where("lines is not null"))
    has_price = F.col("price").isNotNull()
    sums = priced.groupBy(*line).agg(
        F.sum(F.when(has_price, F.col("complete_lines")).otherwise(0)).alias("priced_lines"), F.sum("lines").alias("lines"),
        F.coalesce(F.sum(F.when(has_price, F.col("total_usd"))), F.lit(0)).cast(SUM4).alias("revenue_usd"),
        F.coalesce(F.sum(F.col("quantity").cast("double") * F.col("price")), F.lit(0.0)).alias("replacement_cost_usd"))
    return sums.select(
        *line, "priced_lines", (F.col("lines") - F.col("priced_lines")).alias("unpriced_lines"), "revenue_usd", "replacement_cost_usd",
        safe_divide(F.col("revenue_usd").cast("double") - F.col("replacement_cost_usd"), "revenue_usd").alias("replacement_margin_pct"),
    ).orderBy(*asc("company", "month", "product_line", "product_family"))
