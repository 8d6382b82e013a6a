"""Each job against an independent DuckDB statement of what it returns, over the same raw tables."""

import os

import pytest

from ledgerlens.operators import clean_sql, forecast_sql, quality_sql, reports_sql
from ledgerlens.plans import jobs
from oracle import compare

CASES = {
    "clean_sales": clean_sql.CLEAN_SALES_SQL,
    "clean_purchases": clean_sql.CLEAN_PURCHASES_SQL,
    "clean_inventory": clean_sql.CLEAN_INVENTORY_SQL,
    "clean_products": clean_sql.CLEAN_PRODUCTS_SQL,
    "clean_receivables": clean_sql.CLEAN_RECEIVABLES_SQL,
    "clean_payables": clean_sql.CLEAN_PAYABLES_SQL,
    "aging_label_map": clean_sql.AGING_LABEL_MAP_SQL,
    "monthly_product_sales": reports_sql.MONTHLY_PRODUCT_SALES_SQL,
    "monthly_sales_summary": reports_sql.MONTHLY_SALES_SUMMARY_SQL,
    "product_line_performance": reports_sql.PRODUCT_LINE_PERFORMANCE_SQL,
    "customer_performance": reports_sql.CUSTOMER_PERFORMANCE_SQL,
    "revenue_trend": reports_sql.REVENUE_TREND_SQL,
    "top_product_lines": reports_sql.TOP_PRODUCT_LINES_SQL,
    "purchase_supplier_product": reports_sql.PURCHASE_SUPPLIER_PRODUCT_SQL,
    "purchase_price_trend": reports_sql.PURCHASE_PRICE_TREND_SQL,
    "late_delivery_categories": reports_sql.LATE_DELIVERY_CATEGORIES_SQL,
    "monthly_inventory_summary": reports_sql.MONTHLY_INVENTORY_SUMMARY_SQL,
    "inventory_value_by_product_line": reports_sql.INVENTORY_VALUE_BY_PRODUCT_LINE_SQL,
    "top_inventory_positions": reports_sql.TOP_INVENTORY_POSITIONS_SQL,
    "ar_aging_summary": reports_sql.AR_AGING_SUMMARY_SQL,
    "ap_aging_summary": reports_sql.AP_AGING_SUMMARY_SQL,
    "top_customers_overdue_ar": reports_sql.TOP_CUSTOMERS_OVERDUE_AR_SQL,
    "top_suppliers_overdue_ap": reports_sql.TOP_SUPPLIERS_OVERDUE_AP_SQL,
    "aging_bucket_totals": reports_sql.AGING_BUCKET_TOTALS_SQL,
    "ledger_balances": reports_sql.LEDGER_BALANCES_SQL,
    "sales_period": reports_sql.SALES_PERIOD_SQL,
    "average_inventory": reports_sql.AVERAGE_INVENTORY_SQL,
    "working_capital_kpis": reports_sql.WORKING_CAPITAL_KPIS_SQL,
    "working_capital_days": reports_sql.WORKING_CAPITAL_DAYS_SQL,
    "dq_missing_values": quality_sql.DQ_MISSING_VALUES_SQL,
    "dq_duplicate_keys": quality_sql.DQ_DUPLICATE_KEYS_SQL,
    "dq_invalid_dates": quality_sql.DQ_INVALID_DATES_SQL,
    "dq_negative_values": quality_sql.DQ_NEGATIVE_VALUES_SQL,
    "dq_sales_reconciliation": quality_sql.DQ_SALES_RECONCILIATION_SQL,
    "dq_aging_reconciliation": quality_sql.DQ_AGING_RECONCILIATION_SQL,
    "forecast_series_selection": forecast_sql.FORECAST_SERIES_SELECTION_SQL,
    "demand_history_fill": forecast_sql.DEMAND_HISTORY_FILL_SQL,
    "trailing_average_forecast": forecast_sql.TRAILING_AVERAGE_FORECAST_SQL,
    "item_master_coverage": quality_sql.ITEM_MASTER_COVERAGE_SQL,
}

# Ordered results whose row order is part of what they return.
ORDERED = {"revenue_trend", "top_product_lines", "top_inventory_positions", "working_capital_days"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, small_dir, name):
    problems = compare(getattr(jobs, name)(spark, small_dir), CASES[name], small_dir, ordered=name in ORDERED)
    assert not problems, problems


@pytest.mark.parametrize("name", ["clean_sales", "clean_products", "clean_receivables", "dq_duplicate_keys",
                                  "product_line_performance", "working_capital_kpis"])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    if not os.path.isdir(odd_dir):
        pytest.skip("no table copy with odd rows next to the scale folders")
    problems = compare(getattr(jobs, name)(spark, odd_dir), CASES[name], odd_dir)
    assert not problems, problems
