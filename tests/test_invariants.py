from pyspark.sql import functions as F

from ledgerlens.operators import aging, clean, inventory, sales
from ledgerlens.plans import jobs
from ledgerlens.sources.exports import read_export
from oracle import row_key

SUMS = ["quantity_sold", "revenue_usd", "revenue_idr", "cogs_idr", "gross_profit_idr"]


def keyed(df, keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_product_sales_roll_up_to_monthly_summary(spark, small_dir):
    fact = clean.clean_sales(read_export(spark, small_dir, "sales"))
    rolled = sales.monthly_product_sales(fact).groupBy("company", "month").agg(
        *[F.sum(c).alias(c) for c in SUMS], F.sum("invoice_count").alias("invoice_line_count"))
    summary = keyed(sales.monthly_sales_summary(fact), ["company", "month"])
    got = keyed(rolled, ["company", "month"])
    assert got.keys() == summary.keys()
    for k, r in got.items():
        for c in SUMS + ["invoice_line_count"]:
            assert r[c] == summary[k][c], (k, c)


def test_bucket_totals_equal_ledger_balances_and_splits_add_up(spark, small_dir):
    totals = {r["table"]: r.outstanding for r in
              jobs.aging_bucket_totals(spark, small_dir).groupBy("table").agg(F.sum("outstanding").alias("outstanding")).collect()}
    ledgers = {r.ledger: r for r in jobs.ledger_balances(spark, small_dir).collect()}
    assert totals["AR"] == ledgers["AR"].total_outstanding and totals["AP"] == ledgers["AP"].total_outstanding
    fact = jobs.clean_receivables(spark, small_dir).where(F.col("outstanding").isNotNull())
    bad = fact.where(F.col("overdue_amount") + F.col("current_or_future_amount") != F.col("outstanding")).count()
    assert bad == 0


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    raw = read_export(spark, small_dir, "sales")
    a = sales.product_line_performance(clean.clean_sales(raw))
    b = sales.product_line_performance(clean.clean_sales(raw.repartition(7, "CustName")))
    assert sorted(map(row_key, a.collect()), key=repr) == sorted(map(row_key, b.collect()), key=repr)
    inv = read_export(spark, small_dir, "inventory")
    x = inventory.monthly_inventory_summary(clean.clean_inventory(inv))
    y = inventory.monthly_inventory_summary(clean.clean_inventory(inv.repartition(5)))
    assert sorted(map(row_key, x.collect()), key=repr) == sorted(map(row_key, y.collect()), key=repr)


def test_forecast_bands_are_ordered_and_complete(spark, small_dir):
    results = jobs.forecast_results(spark, small_dir).collect()
    selected = jobs.forecast_series_selection(spark, small_dir).count()
    assert len(results) == 3 * selected
    assert all(0 <= r.lower_bound <= r.forecast_quantity <= r.upper_bound for r in results)
    assert {r.model_used for r in results} <= {"ARIMA(1,1,1)", "trailing_3_month_average"}


def test_approximate_counts_within_stated_error(spark, small_dir):
    exact = keyed(jobs.monthly_sales_summary(spark, small_dir), ["company", "month"])
    approx = keyed(jobs.approx_monthly_customer_counts(spark, small_dir), ["company", "month"])
    assert approx.keys() == exact.keys()
    for k, r in approx.items():
        e = exact[k].customer_count
        limit = 1 if e < 20 else 0.05 * e
        assert abs(r.customer_count_approx - e) <= limit
        assert r.invoice_line_count == exact[k].invoice_line_count


def test_approximate_thresholds_within_rank_error(spark, small_dir):
    fact = clean.clean_inventory(read_export(spark, small_dir, "inventory"))
    row = inventory.approx_inventory_thresholds(fact).first()
    rollup = inventory.monthly_inventory_rollup(fact).where(F.col("month") == row.latest_month)
    assert rollup.count() == row.latest_month_rows
    values = sorted(float(r[0]) for r in rollup.select("inventory_value_idr").collect())
    n = len(values)
    ranks = [i for i, v in enumerate(values, start=1) if v == row.high_value_threshold]
    assert ranks and min(abs(i - 0.8 * n) for i in ranks) <= max(0.01 * n, 1)


def test_top_overdue_has_every_overdue_counterparty(spark, small_dir):
    fact = clean.clean_payables(read_export(spark, small_dir, "ap"))
    report = aging.top_overdue(fact, "supplier")
    expected = fact.where(F.col("overdue_amount") > 0).select("company", "card_name").distinct().count()
    assert report.count() == expected


def test_published_forecast_takes_each_series_from_its_routed_model(spark, small_dir):
    from ledgerlens.operators import forecast

    parts = forecast.build_forecast(sales.monthly_product_sales(clean.clean_sales(read_export(spark, small_dir, "sales"))))
    routed = {(r.company, r.product_line): r.model_used for r in parts["routing"].collect()}
    cols = ["forecast_quantity", "lower_bound", "upper_bound", "training_months"]
    trailing = {(r.company, r.product_line, r.forecast_month): tuple(r[c] for c in cols) for r in parts["trailing"].collect()}
    arima = {(r.company, r.product_line, r.forecast_month): tuple(r[c] for c in cols) for r in parts["arima"].collect()}
    for r in parts["results"].collect():
        key = (r.company, r.product_line, r.forecast_month)
        assert r.model_used == routed[(r.company, r.product_line)]
        source = arima if r.model_used == "ARIMA(1,1,1)" else trailing
        assert tuple(r[c] for c in cols) == source[key]
