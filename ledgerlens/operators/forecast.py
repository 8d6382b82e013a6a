"""Per-product-line demand forecasts.

Series are (company, product_line) monthly quantities from the monthly product
sales report, families merged.  The plan is relational up to the model fit:

1. selection: two ``row_number`` windows per company over series totals;
2. history: each selected series' months from its first month to the global
   last month, from ``sequence`` + ``explode``, left-joined to the quantities;
3. horizon: the months after the global last month;
4. trailing average: ``avg`` and ``stddev_pop`` over each series' last months;
5. ARIMA: ``groupBy(series).applyInPandas`` fits each long-enough series in its
   own task with the NumPy kernel in ``arima``;
6. routing and results: joins that pick the model per series.

Every step works on series-month rows (a few dozen per series, ten series per
company at most), so nothing here grows with the number of sales lines.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.hierarchy import month_start
from ledgerlens.operators import arima as arima_kernel
from ledgerlens.operators.arima import Z_80, series_forecaster
from ledgerlens.operators.sales import SUM4

# The per-series kernel is shipped with each task by value, so executors need
# only NumPy and pandas, not this library on their path.
cloudpickle.register_pickle_by_value(arima_kernel)

TOP_N = 5
HORIZON = 3
MIN_ARIMA_MONTHS = 6
TRAILING_MONTHS = 3
TRAILING_Z = 1.96

ARIMA_MODEL = "ARIMA(1,1,1)"
TRAILING_MODEL = "trailing_3_month_average"

REASON_NOTES = {
    "sufficient_history": "ARIMA(1,1,1) fitted by exact maximum likelihood; 80% interval.",
    "short_history": "Fewer than six months of history; flat trailing three-month average with a 95% band.",
    "no_positive_demand": "No positive demand in the history; flat trailing three-month average with a 95% band.",
    "fit_failed": "ARIMA fit failed or was not finite; flat trailing three-month average with a 95% band.",
}

SERIES = ("company", "product_line")

FORECAST_COLUMNS = ("company", "product_line", "forecast_month", "forecast_quantity", "lower_bound",
                    "upper_bound", "model_used", "training_months", "notes")


def join_series(left: DataFrame, right: DataFrame, how: str = "inner", extra: tuple[str, ...] = ()) -> DataFrame:
    """Join on the series key (plus ``extra`` keys) with a null-safe company.

    A null company is its own series, so the company match is ``<=>``.
    """
    keys = ("company", "product_line", *extra)
    r = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    cond = [left["company"].eqNullSafe(r["_r_company"])]
    cond += [left[k] == r[f"_r_{k}"] for k in keys[1:]]
    out = left.join(r, cond, how)
    return out if how in ("left_semi", "left_anti") else out.drop(*[f"_r_{k}" for k in keys])


def _monthly_series(monthly_product_sales: DataFrame) -> DataFrame:
    """Dated monthly revenue and quantity per series, families merged."""
    return (
        monthly_product_sales.where(F.col("month").isNotNull())
        .groupBy("company", "product_line", "month")
        .agg(F.sum("revenue_idr").alias("revenue_idr"), F.sum("quantity_sold").alias("quantity"))
    )


def forecast_series_selection(monthly_product_sales: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Top ``top_n`` lines per company by revenue, united with the top ``top_n`` by quantity."""
    totals = (
        _monthly_series(monthly_product_sales)
        .groupBy("company", "product_line")
        .agg(F.coalesce(F.sum("revenue_idr"), F.lit(0)).cast(SUM4).alias("revenue_idr"),
             F.coalesce(F.sum("quantity"), F.lit(0)).cast(SUM4).alias("quantity_sold"))
    )
    by_company = Window.partitionBy("company")
    ranked = totals.withColumns({
        "_r_rev": F.row_number().over(by_company.orderBy(F.col("revenue_idr").desc(), F.col("product_line").asc())),
        "_r_qty": F.row_number().over(by_company.orderBy(F.col("quantity_sold").desc(), F.col("product_line").asc())),
    })
    return (
        ranked.where((F.col("_r_rev") <= top_n) | (F.col("_r_qty") <= top_n))
        .select("company", "product_line", "revenue_idr", "quantity_sold",
                (F.col("_r_rev") <= top_n).alias("by_revenue"), (F.col("_r_qty") <= top_n).alias("by_quantity"))
    )


def global_last_month(monthly_product_sales: DataFrame) -> DataFrame:
    """One row: the greatest month over all companies (null when nothing is dated)."""
    return monthly_product_sales.agg(F.max("month").alias("last_month"))


def demand_history_fill(monthly_product_sales: DataFrame, selection: DataFrame, last_month: DataFrame | None = None) -> DataFrame:
    """Zero-filled monthly quantity per selected series, from its first month to the global last month.

    ``last_month`` may name a later last month than the sales have.
    """
    monthly = _monthly_series(monthly_product_sales).select("company", "product_line", "month", "quantity")
    chosen = join_series(monthly, selection.select(*SERIES), "left_semi")
    first = chosen.groupBy(*SERIES).agg(F.min("month").alias("first_month"))
    spine = (
        first.crossJoin(F.broadcast(last_month or global_last_month(monthly_product_sales)))
        .where(F.col("last_month").isNotNull())
        .select(*SERIES, "first_month",
                F.explode(F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    )
    filled = join_series(spine, chosen, "left", extra=("month",))
    return filled.select(
        *SERIES, "month",
        (F.months_between("month", "first_month").cast("int") + 1).alias("month_index"),
        F.coalesce(F.col("quantity"), F.lit(0)).cast(SUM4).alias("quantity"),
    )


def forecast_horizon(monthly_product_sales: DataFrame, periods: int = HORIZON, last_month: DataFrame | None = None) -> DataFrame:
    """The ``periods`` month starts after the global last month; none if nothing is dated."""
    return (
        (last_month or global_last_month(monthly_product_sales))
        .where(F.col("last_month").isNotNull())
        .select(F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("step"), "last_month")
        .select(F.col("step").cast("int"), F.add_months("last_month", F.col("step")).alias("forecast_month"))
    )


def series_stats(history: DataFrame) -> DataFrame:
    """Filled month count and total quantity per series."""
    return history.groupBy(*SERIES).agg(
        F.count(F.lit(1)).cast("int").alias("training_months"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast(SUM4).alias("total_quantity"),
    )


def trailing_average_forecast(history: DataFrame, horizon: DataFrame, months: int = TRAILING_MONTHS,
                              z: float = TRAILING_Z) -> DataFrame:
    """Flat forecast from the mean of each series' last ``months`` filled months, with a ``z`` band."""
    stats = series_stats(history).select(*SERIES, "training_months")
    tail = join_series(history, stats).where(F.col("month_index") > F.col("training_months") - months)
    agg = tail.groupBy(*SERIES, "training_months").agg(
        F.avg(F.col("quantity").cast("double")).alias("mean"),
        F.stddev_pop(F.col("quantity").cast("double")).alias("sd"),
    )
    m = F.greatest(F.col("mean"), F.lit(0.0))
    sd = F.coalesce(F.col("sd"), F.lit(0.0))
    flat = agg.select(*SERIES, "training_months", m.alias("forecast_quantity"),
                      F.greatest(m - F.lit(z) * sd, F.lit(0.0)).alias("lower_bound"),
                      (m + F.lit(z) * sd).alias("upper_bound"))
    return flat.crossJoin(F.broadcast(horizon)).select(
        *SERIES, "forecast_month", "forecast_quantity", "lower_bound", "upper_bound", "training_months")


ARIMA_OUTPUT = T.StructType([
    T.StructField("company", T.StringType()),
    T.StructField("product_line", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("forecast_quantity", T.DoubleType()),
    T.StructField("lower_bound", T.DoubleType()),
    T.StructField("upper_bound", T.DoubleType()),
    T.StructField("training_months", T.IntegerType()),
])


def arima_candidates(history: DataFrame, min_months: int = MIN_ARIMA_MONTHS) -> DataFrame:
    """Histories of series long enough and with positive demand for the ARIMA model."""
    stats = series_stats(history).where(
        (F.col("training_months") >= min_months) & (F.col("total_quantity") > 0)).select(*SERIES)
    return join_series(history, stats, "left_semi")


def arima_forecast(history: DataFrame, horizon: DataFrame, min_months: int = MIN_ARIMA_MONTHS,
                   z: float = Z_80, periods: int = HORIZON) -> DataFrame:
    """ARIMA(1,1,1) forecasts of each routed series; a failed fit leaves its series out."""
    candidates = arima_candidates(history, min_months).select(
        *SERIES, "month_index", F.col("quantity").cast("double").alias("quantity"))
    fitter = series_forecaster(list(SERIES), [f.name for f in ARIMA_OUTPUT.fields], periods, z)
    fitted = candidates.groupBy(*SERIES).applyInPandas(fitter, ARIMA_OUTPUT)
    return fitted.join(F.broadcast(horizon), "step").select(
        *SERIES, "forecast_month", "forecast_quantity", "lower_bound", "upper_bound", "training_months")


def _reason(months: Column, total: Column, fitted: Column, min_months: int) -> Column:
    """Why a series gets its model."""
    return (F.when(months < min_months, F.lit("short_history"))
            .when(total <= 0, F.lit("no_positive_demand"))
            .when(~fitted, F.lit("fit_failed"))
            .otherwise(F.lit("sufficient_history")))


def _model(reason: Column) -> Column:
    return F.when(reason == "sufficient_history", F.lit(ARIMA_MODEL)).otherwise(F.lit(TRAILING_MODEL))


def forecast_model_routing(selection: DataFrame, history: DataFrame, arima: DataFrame,
                           min_months: int = MIN_ARIMA_MONTHS) -> DataFrame:
    """Model and reason per selected series."""
    stats = series_stats(history)
    fitted = arima.select(*SERIES).distinct().withColumn("_fitted", F.lit(True))
    base = join_series(join_series(selection.select(*SERIES), stats, "left"), fitted, "left")
    months = F.coalesce(F.col("training_months"), F.lit(0))
    total = F.coalesce(F.col("total_quantity"), F.lit(0).cast(SUM4))
    reason = _reason(months, total, F.col("_fitted").isNotNull(), min_months)
    return base.select(*SERIES, months.cast("int").alias("training_months"), total.alias("total_quantity"),
                       _model(reason).alias("model_used"), reason.alias("reason"))


def _notes() -> Column:
    expr = None
    for reason, text in REASON_NOTES.items():
        cond = F.col("reason") == reason
        expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))
    return expr


def forecast_results(history: DataFrame, trailing: DataFrame, arima: DataFrame,
                     min_months: int = MIN_ARIMA_MONTHS) -> DataFrame:
    """The routed model's rows per series and forecast month, sorted by series and month.

    Every selected series has a trailing average, so the ARIMA rows join onto it and each row
    picks its model: every series is fitted once.
    """
    values = ("forecast_quantity", "lower_bound", "upper_bound")
    fits = arima.select(*SERIES, "forecast_month", F.struct(*values).alias("_arima"))
    totals = series_stats(history).select(*SERIES, "total_quantity")
    both = join_series(join_series(trailing, totals), fits, "left", extra=("forecast_month",))
    fitted = F.col("_arima").isNotNull()
    rows = both.withColumn("reason", _reason(F.col("training_months"), F.col("total_quantity"), fitted, min_months))
    return rows.select(
        *SERIES, "forecast_month", *(F.when(fitted, F.col(f"_arima.{v}")).otherwise(F.col(v)).alias(v) for v in values),
        _model(F.col("reason")).alias("model_used"), F.col("training_months").cast("int"), _notes().alias("notes"),
    ).orderBy(*[F.col(c).asc_nulls_last() for c in ("company", "product_line", "forecast_month")])


def build_forecast(monthly_product_sales: DataFrame, top_n: int = TOP_N, periods: int = HORIZON, last_month: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every stage of the forecast, as lazy DataFrames sharing one monthly report."""
    selection = forecast_series_selection(monthly_product_sales, top_n)
    history = demand_history_fill(monthly_product_sales, selection, last_month)
    horizon = forecast_horizon(monthly_product_sales, periods, last_month)
    trailing = trailing_average_forecast(history, horizon)
    arima = arima_forecast(history, horizon, periods=periods)
    routing = forecast_model_routing(selection, history, arima)
    results = forecast_results(history, trailing, arima)
    return {
        "selection": selection, "history": history, "horizon": horizon, "trailing": trailing,
        "arima": arima, "routing": routing, "results": results,
    }


def forecast_bands(results: DataFrame, width: int = 55) -> DataFrame:
    """Forecast rows with a chart label (company and line, cut to ``width``), in month order."""
    label = F.substring(F.concat_ws(" | ", "company", "product_line"), 1, width)
    return results.select(
        label.alias("label"), *SERIES, "forecast_month", "forecast_quantity", "lower_bound", "upper_bound",
        "model_used",
    ).orderBy(F.col("forecast_month").asc_nulls_last(), F.col("label").asc_nulls_last())


def forecast_preview(results: DataFrame, n: int = 15) -> DataFrame:
    return results.orderBy(*[F.col(c).asc_nulls_last() for c in ("company", "product_line", "forecast_month")]).limit(n)


def forecast_backtest(monthly_product_sales: DataFrame, periods: int = HORIZON) -> DataFrame:
    """The forecast of the last ``periods`` known months, made from earlier sales alone, beside what was sold.

    Which series are forecast, and by which model, is decided from the earlier sales as well, so the held-out months can't leak in.
    """
    origin = global_last_month(monthly_product_sales).select(F.add_months("last_month", -periods).alias("last_month"))
    earlier = monthly_product_sales.crossJoin(F.broadcast(origin)).where(F.col("month") <= F.col("last_month")).drop("last_month")
    results = build_forecast(earlier, periods=periods, last_month=origin)["results"].withColumnRenamed("forecast_month", "month")
    sold = _monthly_series(monthly_product_sales).select(*SERIES, "month", F.col("quantity").alias("sold"))
    actual = F.coalesce("sold", F.lit(0)).cast(SUM4)
    return join_series(results, sold, "left", extra=("month",)).select(
        *SERIES, "month", "model_used", "training_months", "forecast_quantity", actual.alias("actual_quantity"),
        F.abs(F.col("forecast_quantity") - actual.cast("double")).alias("absolute_error"),
        actual.cast("double").between(F.col("lower_bound"), F.col("upper_bound")).alias("in_band"),
    ).orderBy(*[F.col(c).asc_nulls_last() for c in ("company", "product_line", "month")])


def stock_projection(results: DataFrame, fact_inventory: DataFrame, fact_purchases: DataFrame) -> DataFrame:
    """The forecast beside stock on hand and deliveries due, added up month by month; below zero, a line runs short.

    Stock and open orders are summed per series before they meet the forecast, so several warehouses or orders never repeat a row.
    """
    months = Window.partitionBy()
    stock = (fact_inventory.where(F.col("month").isNotNull()).groupBy(*SERIES, "month").agg(F.sum("on_hand_qty").alias("stock"))
             .withColumn("latest", F.max("month").over(months)).where("month = latest").select(*SERIES, "stock"))
    due = (fact_purchases.where(~F.col("has_actual_delivery_date")).withColumn("forecast_month", month_start("expected_deliv_date"))
           .groupBy(*SERIES, "forecast_month").agg(F.sum("quantity").alias("due")))
    rows = join_series(join_series(results, stock, "left"), due, "left", extra=("forecast_month",))
    on_hand, incoming = (F.coalesce(c, F.lit(0)).cast(SUM4) for c in ("stock", "due"))
    so_far = Window.partitionBy(*SERIES).orderBy("forecast_month")
    rows = rows.select(*SERIES, "forecast_month", "forecast_quantity", on_hand.alias("on_hand_quantity"), incoming.alias("incoming_quantity"))
    projected = (F.col("on_hand_quantity") + F.sum("incoming_quantity").over(so_far)).cast("double") - F.sum("forecast_quantity").over(so_far)
    return rows.withColumn("projected_quantity", projected).orderBy(*[F.col(c).asc_nulls_last() for c in ("company", "product_line", "forecast_month")])
