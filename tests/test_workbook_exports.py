"""From exports to reports without a preset checkpoint folder, and from workbooks to cleaned tables."""

from ledgerlens.operators import forecast
from ledgerlens.plans import jobs
from ledgerlens.sources.exports import EXPORTS, export_of_books, scan_export_books
from ledgerlens.operators.clean import clean_products, clean_sales


def test_workbooks_reach_the_cleaners(spark, small_dir):
    rows = scan_export_books(spark.read.parquet(f"{small_dir}/export_books.parquet"))
    assert {r[0] for r in rows.select("dataset").distinct().collect()} == set(EXPORTS)
    sales = clean_sales(export_of_books(rows, "sales"))
    assert sales.count() > 0 and sales.where("inv_date is not null and year(inv_date) not in (2020, 2021)").count() == 0
    assert clean_products(export_of_books(rows, "products")).count() > 0


def test_two_quality_reports_do_not_disturb_each_other(spark, small_dir):
    first, second = jobs.data_quality_report(spark, small_dir), jobs.top_quality_issues(spark, small_dir)
    assert second.count() > 0 and first.count() > 0


def test_every_series_gets_all_months_of_a_longer_horizon(spark, small_dir):
    monthly = jobs.monthly_product_sales(spark, small_dir).checkpoint()
    results = forecast.build_forecast(monthly, periods=6)["results"]
    assert {r["count"] for r in results.groupBy("company", "product_line").count().collect()} == {6}


def test_gross_profit_keeps_eight_decimals(spark):
    header = EXPORTS["sales"].required
    row = {h: "x" for h in header} | {"InvDate": "2024-01-05", "Quantity": "1.0001", "TotalIDR": "10", "MovingAvgCost": "1.0003"}
    line = clean_sales(spark.createDataFrame([tuple(row[h] for h in header)], ", ".join(f"`{h}` string" for h in header))).first()
    assert str(line.gross_profit_idr) == "8.99959997"
