import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.operators import aging, clean, forecast, inventory, kpis, quality, sales
from ledgerlens.sources.exports import EXPORTS, as_text

SALES_HEADERS = EXPORTS["sales"].required
AGING_HEADERS = EXPORTS["ar"].required
INVENTORY_HEADERS = EXPORTS["inventory"].required
PURCHASE_HEADERS = EXPORTS["purchases"].required


def raw_frame(spark, headers, rows):
    """Raw export rows as all-text cells; missing cells are null."""
    data = [tuple(r.get(h) for h in headers) for r in rows]
    schema = ", ".join(f"`{h}` string" for h in headers)
    return as_text(spark.createDataFrame(data, schema))


def sale(company="C1", date="2024-01-15", cust="Cust A", line="Line A", qty="10", total_idr="1000",
         cost="50", price_idr="100", category="Fam A", group=None):
    return {"Company": company, "InvDate": date, "CustName": cust, "ItemCategory": category, "ItemGroup": group,
            "ParentName": line, "ItemCode": "I1", "Quantity": qty, "PriceUSD": "1", "TotalUSD": "10",
            "PriceIDR": price_idr, "TotalIDR": total_idr, "MovingAvgCost": cost}


def test_sales_dedupe_after_parsing_and_derived_columns(spark):
    # The second row is the same line written differently; the third differs only by time of day.
    rows = [sale(), sale(qty=" 10.00 ", date="45306"), sale(date="45306.5"), sale(qty="-2", total_idr="-200")]
    fact = clean.clean_sales(raw_frame(spark, SALES_HEADERS, rows))
    got = fact.orderBy("quantity").collect()
    assert len(got) == 3
    ret = got[0]
    assert ret.quantity == Decimal("-2") and ret.cogs_idr == Decimal("-100")
    assert ret.gross_profit_idr == Decimal("-100") and ret.gross_margin_pct == 0.5
    assert ret.month == dt.date(2024, 1, 1) and ret.product_family == "Fam A" and ret.product_line == "Line A"
    assert all(r.inv_date == dt.date(2024, 1, 15) for r in got)


def test_purchase_delivery_rules(spark):
    base = {"Company": "C", "PONumber": "1,000", "DocDate": "2024-01-01", "ExpectedDelivDate": "2024-01-10",
            "CardName": "S", "ItmsGrpNam": "G", "Quantity": "5", "PriceUSD": "2"}
    rows = [dict(base, ActualDelivDate="2024-01-10"), dict(base, ActualDelivDate=None, Quantity="6"),
            dict(base, ActualDelivDate="2024-01-13", Quantity="7"), dict(base, ActualDelivDate="2024-01-08", Quantity="8")]
    fact = clean.clean_purchases(raw_frame(spark, PURCHASE_HEADERS, rows)).orderBy("quantity").collect()
    on_time, never, late, early = fact
    assert (on_time.is_late_delivery, on_time.delivery_delay_days, on_time.purchase_lead_time_days) == (False, 0, 9)
    assert (never.is_late_delivery, never.delivery_delay_days, never.has_actual_delivery_date) == (False, None, False)
    assert (late.is_late_delivery, late.delivery_delay_days) == (True, 3)
    assert (early.is_late_delivery, early.delivery_delay_days) == (False, -2)
    assert on_time.product_family == "G" and on_time.po_number == Decimal("1000")


def test_products_keep_last_row_of_key(spark):
    headers = ["source_row", "source_file"] + [h for h in EXPORTS["products"].required if h != "source_row"]
    rows = [(1, "f", "C", None, None, None, None, "I1", "A", "KG", "10"),
            (2, "f", "C", None, None, None, None, "I1", "B", "KG", "11"),
            (3, "f", "C", None, None, None, None, "I1", "A", "KG", "10"),
            (4, "f", "C", "G", None, None, None, "I2", "X", "KG", "5")]
    schema = "source_row long, source_file string, " + ", ".join(f"`{h}` string" for h in headers[2:])
    dim = clean.clean_products(as_text(spark.createDataFrame(rows, schema))).orderBy("item_code").collect()
    assert [(r.item_code, r.item_name, r.source_row) for r in dim] == [("I1", "B", 2), ("I2", "X", 4)]
    assert dim[1].product_family == "G" and dim[1].product_line == "G"


def aging_row(**kw):
    base = {"Company": "C", "CardName": "P", "InvNumber": "INV1", "DaysOverdue": "10", "AgingBucket": "1-30",
            "DocTotal": "10", "PaidToDate": "0", "Oustanding": "10"}
    base.update(kw)
    return base


def test_aging_split_and_summary(spark):
    rows = [aging_row(DaysOverdue=None, AgingBucket="90+", InvNumber="A"),
            aging_row(InvNumber="B", Oustanding="10"), aging_row(InvNumber="C", Oustanding="0"),
            aging_row(InvNumber="D", Oustanding="-4", DocTotal="-4")]
    fact = clean.clean_receivables(raw_frame(spark, AGING_HEADERS, rows))
    a = fact.where("inv_number = 'A'").first()
    assert (a.aging_bucket, a.is_overdue, a.current_or_future_amount, a.overdue_amount) == ("90+", False, 10, 0)
    assert a.aging_status == "Current/Future" and a.source_aging_bucket == "90+"
    summary = {r.aging_bucket: r for r in aging.aging_summary(fact, "AR").collect()}
    bucket = summary["1-30"]
    assert bucket.outstanding == Decimal("6") and bucket.document_count == 1 and bucket.record_count == 3
    assert bucket.overdue_amount + bucket.current_or_future_amount == bucket.outstanding
    balances = aging.ledger_balances(fact, fact.limit(0)).where("ledger = 'AR'").first()
    assert balances.total_outstanding == Decimal("16") and balances.overdue == Decimal("6")


def test_dense_ranks(spark):
    rows = [sale(line="L1", total_idr="10"), sale(line="L2", total_idr="10", cust="B"), sale(line="L3", total_idr="5")]
    perf = sales.product_line_performance(clean.clean_sales(raw_frame(spark, SALES_HEADERS, rows)))
    assert {r.product_line: r.revenue_rank for r in perf.collect()} == {"L1": 1, "L2": 1, "L3": 2}


def test_inventory_threshold_interpolates(spark):
    rows = [{"Company": "C", "MovementDate": "2024-03-31", "ItemCategory": "F", "ParentName": f"L{i}",
             "ItemCode": "I", "Warehouse": "W", "OnHandQty": "1", "MAPCost": v} for i, v in enumerate(["1", "2", "3", "10"])]
    rows.append({"Company": "C", "MovementDate": "2024-02-29", "ItemCategory": "F", "ParentName": "L9",
                 "ItemCode": "I", "Warehouse": "W", "OnHandQty": "1", "MAPCost": "6"})
    fact = clean.clean_inventory(raw_frame(spark, INVENTORY_HEADERS, rows))
    th = inventory.latest_month_thresholds(inventory.monthly_inventory_rollup(fact)).first()
    assert abs(th.high_value_threshold - 5.8) < 1e-9
    summary = inventory.monthly_inventory_summary(fact).collect()
    high = {r.product_line for r in summary if r.is_high_value_inventory}
    assert high == {"L3", "L9"}
    slow = {r.product_line for r in summary if r.is_slow_moving_indicator}
    assert slow == {"L3"}


def test_period_days_rules(spark):
    undated = clean.clean_sales(raw_frame(spark, SALES_HEADERS, [sale(date="TBD")]))
    assert kpis.sales_period(undated).first().period_days == 365
    one = clean.clean_sales(raw_frame(spark, SALES_HEADERS, [sale()]))
    assert kpis.sales_period(one).first().period_days == 1


def test_zero_cogs_nulls_dpo_dio_and_cycle(spark):
    s = clean.clean_sales(raw_frame(spark, SALES_HEADERS, [sale(cost="0")]))
    inv = clean.clean_inventory(raw_frame(spark, INVENTORY_HEADERS, [
        {"Company": "C", "MovementDate": "2024-01-31", "OnHandQty": "1", "MAPCost": "5"}]))
    ar = clean.clean_receivables(raw_frame(spark, AGING_HEADERS, [aging_row()]))
    k = kpis.working_capital_kpis(s, inv, ar, ar).first()
    assert k.dso_days is not None and k.dpo_days is None and k.dio_days is None
    assert k.cash_conversion_cycle_days is None


def test_duplicate_key_counts_every_repeated_row(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",)], "company string").withColumn("item_code", F.lit("x"))
    rows = quality.table_checks(df, "dim_product", quality.TableChecks(keys=("company", "item_code"))).collect()
    dup = [r for r in rows if r.check_name == "duplicate_key_check"][0]
    assert (dup.issue_count, dup.records_checked, dup.status) == (3, 4, "WARN")


def test_empty_suite_passes(spark):
    r = quality.empty_suite_report(spark).collect()
    assert [(x.table_name, x.check_name, x.status) for x in r] == [("all_tables", "validation_suite", "PASS")]


def monthly(spark, rows):
    """Monthly product sales rows (company, month, line, quantity) for the forecast stages."""
    data = [(c, m, "F", l, Decimal(q), Decimal(q)) for c, m, l, q in rows]
    return spark.createDataFrame(data, "company string, month date, product_family string, product_line string, "
                                       "quantity_sold decimal(38,4), revenue_idr decimal(38,4)")


def test_history_fill_and_trailing_average(spark):
    mps = monthly(spark, [("C", dt.date(2024, 1, 1), "A", "5"), ("C", dt.date(2024, 3, 1), "A", "7"),
                          ("C", dt.date(2024, 4, 1), "B", "0"), ("C", dt.date(2024, 2, 1), "B", "0"),
                          ("C", dt.date(2024, 3, 1), "B", "30")])
    parts = forecast.build_forecast(mps)
    hist = parts["history"].where("product_line = 'A'").orderBy("month").collect()
    assert [(r.month.month, r.month_index, r.quantity) for r in hist] == [(1, 1, 5), (2, 2, 0), (3, 3, 7), (4, 4, 0)]
    trail = parts["trailing"].where("product_line = 'B'").collect()
    assert len(trail) == 3
    t = trail[0]
    assert abs(t.forecast_quantity - 10) < 1e-9 and t.lower_bound == 0.0 and abs(t.upper_bound - 37.7186) < 1e-3
    horizon = parts["horizon"].orderBy("step").collect()
    assert [r.forecast_month for r in horizon] == [dt.date(2024, 5, 1), dt.date(2024, 6, 1), dt.date(2024, 7, 1)]


def test_model_routing(spark):
    # The global last month is June: "Short" starts in February, so it fills to five months.
    rows = []
    for i in range(2, 7):
        rows.append(("C", dt.date(2024, i, 1), "Short", str(i)))
    for i in range(1, 7):
        rows.append(("C", dt.date(2024, i, 1), "Zero", "0"))
        rows.append(("C", dt.date(2024, i, 1), "Good", str(10 + (i * 7) % 5)))
    mps = monthly(spark, rows)
    stages = forecast.build_forecast(mps)
    routing = {r.product_line: (r.model_used, r.reason, r.training_months) for r in stages["routing"].collect()}
    assert routing["Short"] == ("trailing_3_month_average", "short_history", 5)
    assert routing["Zero"] == ("trailing_3_month_average", "no_positive_demand", 6)
    assert routing["Good"] == ("ARIMA(1,1,1)", "sufficient_history", 6)
    published = stages["results"].collect()
    assert {(r.product_line, r.model_used, r.training_months, r.notes) for r in published} == {
        (line, model, months, forecast.REASON_NOTES[reason]) for line, (model, reason, months) in routing.items()}
    assert len(published) == forecast.HORIZON * len(routing)
    assert stages["results"]._jdf.queryExecution().optimizedPlan().toString().count("FlatMapGroupsInPandas") == 1
    assert all(r.lower_bound <= r.forecast_quantity <= r.upper_bound for r in published)


def test_no_dated_sales_gives_empty_forecast(spark):
    mps = monthly(spark, []).where("false")
    assert forecast.build_forecast(mps)["results"].count() == 0
