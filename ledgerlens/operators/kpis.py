"""Working-capital KPIs: DSO, DPO, DIO and the cash conversion cycle.

Each input reduces to one row (period and totals, average inventory, ledger
balances); the rows are cross-joined, which Spark runs as a broadcast
nested-loop join of single rows, and the ratios are projected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.arith import safe_divide
from ledgerlens.operators.aging import ledger_balances
from ledgerlens.operators.sales import SUM8, dsum

DEFAULT_PERIOD_DAYS = 365

KPI_ASSUMPTION = (
    "DSO, DPO and DIO scale snapshot AR and AP balances and average monthly inventory value "
    "by the sales period length; cost of goods is estimated from moving average cost."
)

EXECUTIVE_METRICS = (
    ("Revenue IDR", "revenue_idr", "IDR"),
    ("Estimated COGS IDR", "cogs_idr", "IDR"),
    ("Total AR Outstanding", "total_ar_outstanding", "IDR"),
    ("Total AP Outstanding", "total_ap_outstanding", "IDR"),
    ("Overdue AR", "overdue_ar", "IDR"),
    ("Overdue AP", "overdue_ap", "IDR"),
    ("DSO Estimate", "dso_days", "Days"),
    ("DPO Estimate", "dpo_days", "Days"),
    ("DIO Estimate", "dio_days", "Days"),
    ("Cash Conversion Cycle", "cash_conversion_cycle_days", "Days"),
)

CHART_METRICS = (
    ("DSO", "dso_days"),
    ("DPO", "dpo_days"),
    ("DIO", "dio_days"),
    ("CCC", "cash_conversion_cycle_days"),
)


def sales_period(fact_sales: DataFrame, default_days: int = DEFAULT_PERIOD_DAYS) -> DataFrame:
    """First and last invoice date, inclusive day count, revenue and cost of goods over all lines."""
    agg = fact_sales.agg(
        F.min("inv_date").alias("period_start"),
        F.max("inv_date").alias("period_end"),
        dsum("total_idr").alias("revenue_idr"),
        dsum("cogs_idr", SUM8).alias("cogs_idr"),
    )
    # ``greatest`` skips nulls, so the no-dates default must be chosen explicitly.
    days = F.when(F.col("period_end").isNull(), F.lit(default_days)).otherwise(
        F.greatest(F.datediff("period_end", "period_start") + F.lit(1), F.lit(1)))
    return agg.select("period_start", "period_end", days.cast("int").alias("period_days"), "revenue_idr", "cogs_idr")


def average_inventory(fact_inventory: DataFrame) -> DataFrame:
    """Mean of monthly stock value totals over the months present; 0 with none."""
    monthly = (
        fact_inventory.where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.sum("inventory_value_idr").alias("value"))
    )
    return monthly.agg(
        F.count(F.lit(1)).alias("months"),
        F.coalesce(F.avg(F.coalesce(F.col("value"), F.lit(0)).cast("double")), F.lit(0.0)).alias("average_inventory_idr"),
    )


def working_capital_kpis(fact_sales: DataFrame, fact_inventory: DataFrame, fact_ar: DataFrame,
                         fact_ap: DataFrame) -> DataFrame:
    """One global row of working-capital KPIs and the balances behind them.

    A ratio is null when its divisor is zero or null, and nulls carry into the cycle.
    """
    period = sales_period(fact_sales)
    inv = average_inventory(fact_inventory).select("average_inventory_idr")
    balances = ledger_balances(fact_ar, fact_ap)
    ar = balances.where(F.col("ledger") == "AR").select(
        F.col("total_outstanding").alias("total_ar_outstanding"),
        F.col("overdue").alias("overdue_ar"),
        F.col("current_or_future").alias("current_or_future_ar"),
    )
    ap = balances.where(F.col("ledger") == "AP").select(
        F.col("total_outstanding").alias("total_ap_outstanding"),
        F.col("overdue").alias("overdue_ap"),
        F.col("current_or_future").alias("current_or_future_ap"),
    )
    row = period.crossJoin(F.broadcast(inv)).crossJoin(F.broadcast(ar)).crossJoin(F.broadcast(ap))
    dbl = {c: F.col(c).cast("double") for c in (
        "revenue_idr", "cogs_idr", "average_inventory_idr", "total_ar_outstanding", "total_ap_outstanding",
        "overdue_ar", "overdue_ap", "current_or_future_ar", "current_or_future_ap")}
    days = F.col("period_days").cast("double")
    dso = safe_divide(dbl["total_ar_outstanding"], dbl["revenue_idr"]) * days
    dpo = safe_divide(dbl["total_ap_outstanding"], dbl["cogs_idr"]) * days
    dio = safe_divide(dbl["average_inventory_idr"], dbl["cogs_idr"]) * days
    return row.select(
        "period_start", "period_end", "period_days",
        dbl["revenue_idr"].alias("revenue_idr"),
        dbl["cogs_idr"].alias("cogs_idr"),
        dbl["average_inventory_idr"].alias("average_inventory_idr"),
        dbl["total_ar_outstanding"].alias("total_ar_outstanding"),
        dbl["total_ap_outstanding"].alias("total_ap_outstanding"),
        dbl["overdue_ar"].alias("overdue_ar"),
        dbl["overdue_ap"].alias("overdue_ap"),
        dbl["current_or_future_ar"].alias("current_or_future_ar"),
        dbl["current_or_future_ap"].alias("current_or_future_ap"),
        dso.alias("dso_days"),
        dpo.alias("dpo_days"),
        dio.alias("dio_days"),
        (dio + dso - dpo).alias("cash_conversion_cycle_days"),
        F.lit(KPI_ASSUMPTION).alias("assumption"),
    )


def _long_rows(kpis: DataFrame, rows) -> DataFrame:
    """Reshape the one KPI row into ordered metric rows."""
    structs = [
        F.struct(F.lit(i).cast("int").alias("seq"), F.lit(r[0]).alias("metric"),
                 F.col(r[1]).cast("double").alias("value"), *([F.lit(r[2]).alias("unit")] if len(r) > 2 else []))
        for i, r in enumerate(rows, start=1)
    ]
    return kpis.select(F.inline(F.array(*structs)))


def executive_summary(kpis: DataFrame) -> DataFrame:
    """The headline KPIs as ten (seq, metric, value, unit) rows."""
    return _long_rows(kpis, EXECUTIVE_METRICS).orderBy("seq")


def working_capital_days(kpis: DataFrame) -> DataFrame:
    """DSO, DPO, DIO and the cycle as four (metric, days) rows, in that order."""
    return _long_rows(kpis, CHART_METRICS).orderBy("seq").select("metric", F.col("value").alias("days"))
