"""Receivables and payables aging reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.aging import bucket_order, normalize_aging_label
from ledgerlens.functions.arith import safe_divide
from ledgerlens.operators.sales import dsum


def aging_label_map(raw_labels: DataFrame) -> DataFrame:
    """Every distinct cleaned source label, its standard bucket and sort order.

    ``raw_labels`` has one column, ``source_label``, already cleaned.
    """
    return (
        raw_labels.distinct()
        .select(
            "source_label",
            normalize_aging_label("source_label").alias("aging_bucket"),
            bucket_order(normalize_aging_label("source_label")).alias("bucket_order"),
        )
        .orderBy("bucket_order", F.col("source_label").asc_nulls_last())
    )


def aging_summary(fact_aging: DataFrame, table_name: str) -> DataFrame:
    """Balances per company and bucket, with documents and counterparties that still owe.

    Credits net off in the sums; document and counterparty counts look only at
    lines with a positive balance.
    """
    owing = F.col("outstanding") > F.lit(0)
    return (
        fact_aging.groupBy("company", "aging_bucket")
        .agg(
            dsum("outstanding").alias("outstanding"),
            dsum("overdue_amount").alias("overdue_amount"),
            dsum("current_or_future_amount").alias("current_or_future_amount"),
            F.count_distinct(F.when(owing, F.col("inv_number"))).alias("document_count"),
            F.count_distinct(F.when(owing, F.col("card_name"))).alias("counterparty_count"),
            F.count(F.lit(1)).alias("record_count"),
        )
        .withColumn("table", F.lit(table_name))
        .orderBy(bucket_order("aging_bucket"), F.col("company").asc_nulls_last(),
                 F.col("aging_bucket").asc_nulls_last())
    )


def top_overdue(fact_aging: DataFrame, counterparty_label: str) -> DataFrame:
    """Every counterparty with overdue balance per company, largest first; no limit."""
    return (
        fact_aging.where(F.col("overdue_amount") > F.lit(0))
        .groupBy("company", F.col("card_name").alias(counterparty_label))
        .agg(
            dsum("overdue_amount").alias("overdue_amount"),
            dsum("outstanding").alias("outstanding"),
            F.max("days_overdue").alias("max_days_overdue"),
            F.count_distinct("inv_number").alias("overdue_documents"),
        )
        .orderBy(F.col("company").asc_nulls_last(), F.col("overdue_amount").desc_nulls_last(),
                 F.col(counterparty_label).asc_nulls_last())
    )


def aging_bucket_totals(ar_summary: DataFrame, ap_summary: DataFrame) -> DataFrame:
    """Outstanding per ledger and bucket across companies, in bucket order."""
    both = ar_summary.unionByName(ap_summary)
    return (
        both.groupBy("table", "aging_bucket")
        .agg(dsum("outstanding").alias("outstanding"))
        .select("table", "aging_bucket", bucket_order("aging_bucket").alias("bucket_order"), "outstanding")
        .orderBy("table", "bucket_order", F.col("aging_bucket").asc_nulls_last())
    )


def ledger_balances(fact_ar: DataFrame, fact_ap: DataFrame) -> DataFrame:
    """Total, overdue and current-or-future balance of each ledger; credits net off."""

    def one(df: DataFrame, ledger: str) -> DataFrame:
        return df.agg(
            dsum("outstanding").alias("total_outstanding"),
            F.coalesce(F.sum(F.when(F.col("is_overdue"), F.col("outstanding"))), F.lit(0))
            .cast("decimal(38,4)").alias("overdue"),
            dsum("current_or_future_amount").alias("current_or_future"),
        ).select(F.lit(ledger).alias("ledger"), "*")

    return one(fact_ar, "AR").unionByName(one(fact_ap, "AP"))


def cash_flow_calendar(receivables: DataFrame, payables: DataFrame) -> DataFrame:
    """Open balances per company and due month, with the running net position; lines without a due month come last.

    Ledger lines are summed by month first, so the window runs over a few rows per company.
    """
    both = receivables.select("company", "due_month", F.col("outstanding").alias("receivable"), F.lit(0).alias("payable")).unionByName(
        payables.select("company", "due_month", F.lit(0).alias("receivable"), F.col("outstanding").alias("payable")))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,4)").alias(c)
    monthly = both.groupBy("company", "due_month").agg(total("receivable"), total("payable"))
    net = (F.col("receivable") - F.col("payable")).cast("decimal(38,4)")
    months = Window.partitionBy("company").orderBy(F.col("due_month").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    return (monthly.withColumn("net_cash", net).withColumn("running_net", F.sum("net_cash").over(months).cast("decimal(38,4)"))
            .orderBy(F.col("company").asc_nulls_last(), F.col("due_month").asc_nulls_last()))


def customer_credit_exposure(fact_sales: DataFrame, fact_ar: DataFrame, period: DataFrame) -> DataFrame:
    """Sales beside open and overdue balances of every customer, and how much of a company's overdue amount the largest hold.

    ``period`` is the one row of ``sales_period``.  Customers are matched by name within a company, null with null; one that is only in
    sales or only in receivables has 0 for the rest.  Customers with equal overdue amounts have the same cumulative share.
    """
    customer = ["company", "customer"]
    sold = fact_sales.groupBy("company", F.col("cust_name").alias("customer")).agg(dsum("total_idr").alias("revenue_idr"))
    owed = fact_ar.withColumn("overdue", F.when(F.col("overdue_amount") > 0, F.col("overdue_amount"))).groupBy("company", F.col("card_name").alias("customer")).agg(
        dsum("outstanding").alias("outstanding"), dsum("overdue").alias("overdue_amount"))
    both = sold.unionByName(owed, allowMissingColumns=True).groupBy(*customer).agg(*(dsum(c).alias(c) for c in ("revenue_idr", "outstanding", "overdue_amount")))
    company = Window.partitionBy("company")
    largest_first = company.orderBy(F.col("overdue_amount").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = both.withColumns({"total": F.sum("overdue_amount").over(company), "held": F.sum("overdue_amount").over(largest_first)})
    return (
        totals.crossJoin(F.broadcast(period.select("period_days")))
        .select(*customer, "revenue_idr", "outstanding", "overdue_amount", (safe_divide("outstanding", "revenue_idr") * F.col("period_days")).alias("dso_days"),
                safe_divide("overdue_amount", "total").alias("overdue_share"), safe_divide("held", "total").alias("cumulative_overdue_share"))
        .orderBy(F.col("company").asc_nulls_last(), F.col("overdue_amount").desc(), F.col("customer").asc_nulls_last())
    )
