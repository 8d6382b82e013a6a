"""Named jobs over a folder of raw exports.

Each job takes a ``SparkSession`` and the folder holding the six exports
(``sales_hist``, ``purch_orders``, ``inventory_snap``, ``master_product``,
``ar_aging_det``, ``ap_aging_det``), reads only the exports it needs, cleans
them and returns the report as a lazy DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import clean_text
from ledgerlens.operators import aging, clean, forecast, inventory, kpis, purchases, quality, replacement, sales
from ledgerlens.sources.exports import EXPORTS
from ledgerlens.sources.exports import load_exports as _load_exports
from ledgerlens.sources.exports import read_all_exports, read_export, scan_export_books
from ledgerlens.plans import batch
from ledgerlens.session import checkpoint_root
from ledgerlens.sources.headers import header_report
from ledgerlens.streaming import sales_stream


def fact(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One cleaned table, read and cleaned from its export."""
    for table, dataset, fn in clean.CLEANED_TABLES:
        if table == name:
            return fn(read_export(spark, source_dir, dataset))
    raise KeyError(name)


def all_facts(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return clean.clean_exports(read_all_exports(spark, source_dir))


# Sources and cleaning

def load_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_exports(spark, source_dir)


def standardize_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    return header_report(spark, read_all_exports(spark, source_dir))


def clean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact(spark, source_dir, "fact_sales")


def clean_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact(spark, source_dir, "fact_purchases")


def clean_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact(spark, source_dir, "fact_inventory")


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact(spark, source_dir, "dim_product")


def clean_receivables(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact(spark, source_dir, "fact_ar")


def clean_payables(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact(spark, source_dir, "fact_ap")


# Sales

def monthly_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.monthly_product_sales(clean_sales(spark, source_dir))


def monthly_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.monthly_sales_summary(clean_sales(spark, source_dir))


def product_line_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.product_line_performance(clean_sales(spark, source_dir))


def customer_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.customer_performance(clean_sales(spark, source_dir))


def revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.revenue_trend(monthly_sales_summary(spark, source_dir))


def top_product_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.top_product_lines(product_line_performance(spark, source_dir))


def product_line_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.product_line_preview(product_line_performance(spark, source_dir))


def approx_monthly_customer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.approx_monthly_customer_counts(clean_sales(spark, source_dir))


def sales_period_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per month, quarter and year, by company and for all."""
    return sales.sales_period_rollup(clean_sales(spark, source_dir))


# Purchasing

def purchase_supplier_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchases.purchase_supplier_product(clean_purchases(spark, source_dir))


def purchase_price_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchases.purchase_price_trend(clean_purchases(spark, source_dir))


def late_delivery_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchases.late_delivery_categories(clean_purchases(spark, source_dir))


# Inventory

def monthly_inventory_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.sorted_inventory_rollup(clean_inventory(spark, source_dir))


def monthly_inventory_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.monthly_inventory_summary(clean_inventory(spark, source_dir))


def inventory_value_by_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.inventory_value_by_product_line(clean_inventory(spark, source_dir))


def top_inventory_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.top_inventory_lines(inventory_value_by_product_line(spark, source_dir))


def top_inventory_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.top_inventory_positions(monthly_inventory_summary(spark, source_dir))


def approx_inventory_thresholds(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.approx_inventory_thresholds(clean_inventory(spark, source_dir))


# Receivables and payables

def aging_label_map(spark: SparkSession, source_dir: str) -> DataFrame:
    labels = [
        read_export(spark, source_dir, ds).select(clean_text(F.col("AgingBucket")).alias("source_label"))
        for ds in ("ar", "ap")
    ]
    return aging.aging_label_map(labels[0].unionByName(labels[1]))


def ar_aging_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return aging.aging_summary(clean_receivables(spark, source_dir), "AR")


def ap_aging_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return aging.aging_summary(clean_payables(spark, source_dir), "AP")


def top_customers_overdue_ar(spark: SparkSession, source_dir: str) -> DataFrame:
    return aging.top_overdue(clean_receivables(spark, source_dir), "customer")


def top_suppliers_overdue_ap(spark: SparkSession, source_dir: str) -> DataFrame:
    return aging.top_overdue(clean_payables(spark, source_dir), "supplier")


def overdue_ar_preview(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return top_customers_overdue_ar(spark, source_dir).limit(n)


def aging_bucket_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return aging.aging_bucket_totals(ar_aging_summary(spark, source_dir), ap_aging_summary(spark, source_dir))


def ledger_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    return aging.ledger_balances(clean_receivables(spark, source_dir), clean_payables(spark, source_dir))


# Working capital

def sales_period(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.sales_period(clean_sales(spark, source_dir))


def average_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.average_inventory(clean_inventory(spark, source_dir))


def working_capital_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.working_capital_kpis(
        clean_sales(spark, source_dir), clean_inventory(spark, source_dir),
        clean_receivables(spark, source_dir), clean_payables(spark, source_dir),
    )


def executive_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.executive_summary(working_capital_kpis(spark, source_dir))


def working_capital_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.working_capital_days(working_capital_kpis(spark, source_dir))


# Data quality

def _facts_for_checks(spark: SparkSession, source_dir: str, tables: tuple[str, ...]) -> dict[str, DataFrame]:
    return {t: fact(spark, source_dir, t) for t in tables}


ALL_TABLES = ("fact_sales", "fact_purchases", "fact_inventory", "dim_product", "fact_ar", "fact_ap")
DATED_TABLES = ("fact_sales", "fact_purchases", "fact_inventory", "fact_ar", "fact_ap")


def dq_missing_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.checks_of_kind(_facts_for_checks(spark, source_dir, ALL_TABLES), quality.MISSING)


def dq_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.checks_of_kind(_facts_for_checks(spark, source_dir, ALL_TABLES), quality.DUPLICATE)


def dq_invalid_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.checks_of_kind(_facts_for_checks(spark, source_dir, DATED_TABLES), quality.DATES)


def dq_negative_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.checks_of_kind(_facts_for_checks(spark, source_dir, DATED_TABLES), quality.NEGATIVE)


def dq_sales_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.checks_of_kind(_facts_for_checks(spark, source_dir, ("fact_sales",)), quality.SALES_RECON)


def dq_aging_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.checks_of_kind(_facts_for_checks(spark, source_dir, ("fact_ar", "fact_ap")), quality.AGING_RECON)


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.data_quality_report(_facts_for_checks(spark, source_dir, ALL_TABLES))


def top_quality_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.top_quality_issues(data_quality_report(spark, source_dir))


def unreadable_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw numbers and dates that cleaning can't read, most frequent first, to be corrected where they come from."""
    found = [quality.unreadable_values(read_export(spark, source_dir, dataset), dataset, spec.table) for dataset, spec in EXPORTS.items()]
    return reduce(DataFrame.unionByName, found).orderBy(F.desc("line_count"), "source_table", "column_name", "raw_value")


# Demand forecast

def _monthly_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    # The monthly report is small (company x month x line) and feeds every forecast
    # stage, so its lineage is cut once with a reliable checkpoint.
    checkpoint_root(spark)
    return sales.monthly_product_sales(clean_sales(spark, source_dir)).checkpoint()


def _forecast(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return forecast.build_forecast(_monthly_demand(spark, source_dir))


def forecast_series_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    return _forecast(spark, source_dir)["selection"].orderBy(
        F.col("company").asc_nulls_last(), F.col("revenue_idr").desc(), F.col("product_line"))


def demand_history_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    return _forecast(spark, source_dir)["history"].orderBy(
        F.col("company").asc_nulls_last(), "product_line", "month")


def forecast_horizon(spark: SparkSession, source_dir: str) -> DataFrame:
    return _forecast(spark, source_dir)["horizon"].orderBy("step")


def trailing_average_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return _forecast(spark, source_dir)["trailing"].orderBy(
        F.col("company").asc_nulls_last(), "product_line", "forecast_month")


def arima_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return _forecast(spark, source_dir)["arima"].orderBy(
        F.col("company").asc_nulls_last(), "product_line", "forecast_month")


def forecast_model_routing(spark: SparkSession, source_dir: str) -> DataFrame:
    return _forecast(spark, source_dir)["routing"].orderBy(F.col("company").asc_nulls_last(), "product_line")


def forecast_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return _forecast(spark, source_dir)["results"]


def forecast_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.forecast_bands(forecast_results(spark, source_dir))


def forecast_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.forecast_preview(forecast_results(spark, source_dir))


def forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the forecast would have been off in the last three months."""
    return forecast.forecast_backtest(_monthly_demand(spark, source_dir))


def stock_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which product lines run short in the next three months, given stock and open orders."""
    return forecast.stock_projection(forecast_results(spark, source_dir), clean_inventory(spark, source_dir), clean_purchases(spark, source_dir))


# Batch run, publishing and streaming

def clean_all(spark: SparkSession, source_dir: str) -> DataFrame:
    return batch.clean_all(spark, source_dir)


def reporting_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return batch.reporting_tables(spark, source_dir)


def export_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    return batch.export_layers(spark, source_dir)


def export_layers_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    return batch.export_layers_csv(spark, source_dir)


def incremental_export_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the exports change in a cleaned layer that holds the archived workbooks."""
    return batch.incremental_export_load(spark, source_dir)


def staging_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return batch.staging_tables(spark, source_dir)


def dashboard_bundle(spark: SparkSession, source_dir: str) -> DataFrame:
    return batch.dashboard_bundle(spark, source_dir)


def sql_views(spark: SparkSession, source_dir: str) -> DataFrame:
    return batch.sql_views(spark, source_dir)


def run_all_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return batch.run_all_reports(spark, source_dir)


def sales_stream_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_stream.sales_stream_monthly_summary(spark, source_dir)


def item_master_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    facts = {t: fact(spark, source_dir, t) for t in ("fact_sales", "fact_purchases", "fact_inventory")}
    return quality.item_master_coverage(facts, fact(spark, source_dir, "dim_product"))


def workbook_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of all archived export workbooks, their cells as text by column name."""
    return scan_export_books(spark.read.parquet(f"{source_dir.rstrip('/')}/export_books.parquet"))


def reports_from_workbooks(spark: SparkSession, source_dir: str) -> DataFrame:
    return batch.reports_from_workbooks(spark, source_dir)


def cash_flow_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """When open receivables and payables fall due, and the net position they build up."""
    return aging.cash_flow_calendar(fact(spark, source_dir, "fact_ar"), fact(spark, source_dir, "fact_ap"))


def customer_credit_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which customers tie up cash, and how concentrated the overdue amount is."""
    facts = batch.shared_facts(spark, read_all_exports(spark, source_dir), ("fact_sales", "fact_ar"))
    return aging.customer_credit_exposure(facts["fact_sales"], facts["fact_ar"], kpis.sales_period(facts["fact_sales"]))


def replacement_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product-line margins at the latest purchase prices."""
    return replacement.replacement_margin(clean_sales(spark, source_dir), clean_purchases(spark, source_dir))


def quality_issue_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned lines behind every issue of the data-quality report; each export is cleaned once."""
    return quality.quality_issue_lines(batch.shared_facts(spark, read_all_exports(spark, source_dir), batch.CLEANED_NAMES))
