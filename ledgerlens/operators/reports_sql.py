"""DuckDB SQL that states what each report returns, over the raw exports as views.

A second, independent implementation of the sales, purchasing, inventory,
aging and working-capital reports, used by the tests.  Each statement embeds
the cleaning statements of ``clean_sql`` as common table expressions.
"""

from __future__ import annotations

from ledgerlens.operators.clean_sql import (
    FACT_AP_CTE,
    FACT_AR_CTE,
    FACT_INVENTORY_CTE,
    FACT_PURCHASES_CTE,
    FACT_SALES_CTE,
    bucket_order,
)
from ledgerlens.operators.kpis import KPI_ASSUMPTION


def dsum(col: str, scale: int = 4) -> str:
    return f"CAST(coalesce(sum({col}), 0) AS DECIMAL(38,{scale}))"


def ratio(num: str, den: str) -> str:
    return f"(CASE WHEN CAST({den} AS DOUBLE) = 0 THEN NULL ELSE CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END)"


SALES_SUMS = (f"{dsum('quantity')} AS quantity_sold, {dsum('total_usd')} AS revenue_usd, "
              f"{dsum('total_idr')} AS revenue_idr, {dsum('cogs_idr', 8)} AS cogs_idr, "
              f"{dsum('gross_profit_idr', 8)} AS gross_profit_idr")
SALES_RATIOS = (f"{ratio('revenue_idr', 'quantity_sold')} AS avg_selling_price_idr, "
                f"{ratio('gross_profit_idr', 'revenue_idr')} AS gross_margin_pct")

MONTHLY_PRODUCT_SALES_SQL = f"""
WITH {FACT_SALES_CTE}
SELECT *, {SALES_RATIOS} FROM (
  SELECT company, month, product_family, product_line, {SALES_SUMS}, count(*) AS invoice_count
  FROM fact_sales WHERE month IS NOT NULL GROUP BY ALL
) AS g
ORDER BY company NULLS LAST, month, product_line, product_family
"""

MONTHLY_SALES_SUMMARY_SQL = f"""
WITH {FACT_SALES_CTE}
SELECT company, month, quantity_sold, revenue_usd, revenue_idr, cogs_idr, gross_profit_idr, customer_count,
  product_line_count, invoice_line_count, {SALES_RATIOS} FROM (
  SELECT company, month, {SALES_SUMS}, count(DISTINCT cust_name) AS customer_count,
    count(DISTINCT product_line) AS product_line_count, count(*) AS invoice_line_count
  FROM fact_sales WHERE month IS NOT NULL GROUP BY ALL
) AS g
ORDER BY company NULLS LAST, month
"""

PRODUCT_LINE_PERFORMANCE_SQL = f"""
WITH {FACT_SALES_CTE}
SELECT *,
  CAST(dense_rank() OVER (PARTITION BY company ORDER BY revenue_idr DESC) AS BIGINT) AS revenue_rank,
  CAST(dense_rank() OVER (PARTITION BY company ORDER BY quantity_sold DESC) AS BIGINT) AS quantity_rank
FROM (
  SELECT company, product_family, product_line, quantity_sold, revenue_usd, revenue_idr, cogs_idr, gross_profit_idr,
    customer_count, active_months, {SALES_RATIOS} FROM (
    SELECT company, product_family, product_line, {SALES_SUMS}, count(DISTINCT cust_name) AS customer_count,
      count(DISTINCT month) AS active_months
    FROM fact_sales GROUP BY ALL
  ) AS g
) AS r
ORDER BY company NULLS LAST, revenue_rank, product_line, product_family
"""

CUSTOMER_PERFORMANCE_SQL = f"""
WITH {FACT_SALES_CTE}
SELECT company, cust_name, {dsum('total_idr')} AS revenue_idr, {dsum('total_usd')} AS revenue_usd,
  {dsum('quantity')} AS quantity_sold, count(DISTINCT product_line) AS product_lines, count(*) AS invoice_lines
FROM fact_sales GROUP BY ALL
ORDER BY company NULLS LAST, revenue_idr DESC, cust_name NULLS LAST
"""

REVENUE_TREND_SQL = f"""
WITH {FACT_SALES_CTE}
SELECT month, {dsum('total_idr')} AS revenue_idr FROM fact_sales WHERE month IS NOT NULL
GROUP BY month ORDER BY month
"""

TOP_PRODUCT_LINES_SQL = f"""
WITH {FACT_SALES_CTE}
SELECT product_line, {dsum('total_idr')} AS revenue_idr FROM fact_sales
GROUP BY product_line ORDER BY revenue_idr DESC, product_line LIMIT 10
"""

PRODUCT_LINE_PREVIEW_SQL = f"SELECT * FROM ({PRODUCT_LINE_PERFORMANCE_SQL}) AS p LIMIT 10"

PURCHASE_SUPPLIER_PRODUCT_SQL = f"""
WITH {FACT_PURCHASES_CTE}
SELECT company, card_name, product_family, product_line, {dsum('quantity')} AS purchase_quantity,
  avg(CAST(price_usd AS DOUBLE)) AS avg_purchase_price_usd, count(*) AS po_lines,
  CAST(count_if(has_actual_delivery_date) AS BIGINT) AS delivery_metric_records,
  avg(CAST(purchase_lead_time_days AS DOUBLE)) AS avg_lead_time_days,
  avg(CAST(delivery_delay_days AS DOUBLE)) AS avg_delivery_delay_days,
  CAST(count_if(is_late_delivery) AS BIGINT) AS late_delivery_count
FROM fact_purchases GROUP BY ALL
ORDER BY company NULLS LAST, late_delivery_count DESC, purchase_quantity DESC
"""

PURCHASE_PRICE_TREND_SQL = f"""
WITH {FACT_PURCHASES_CTE}
SELECT company, month, product_family, product_line, {dsum('quantity')} AS purchase_quantity,
  avg(CAST(price_usd AS DOUBLE)) AS avg_purchase_price_usd, count(*) AS po_lines
FROM fact_purchases WHERE month IS NOT NULL GROUP BY ALL
ORDER BY company NULLS LAST, product_line, month
"""

LATE_DELIVERY_CATEGORIES_SQL = f"""
WITH {FACT_PURCHASES_CTE}
SELECT company, card_name, product_family, product_line, count(*) AS late_delivery_count,
  avg(CAST(delivery_delay_days AS DOUBLE)) AS avg_delay_days, max(delivery_delay_days) AS max_delay_days
FROM fact_purchases WHERE is_late_delivery GROUP BY ALL
ORDER BY company NULLS LAST, late_delivery_count DESC, avg_delay_days DESC
"""

_ROLLUP = f"""
SELECT company, month, product_family, product_line, warehouse, {dsum('on_hand_qty')} AS on_hand_qty,
  {dsum('inventory_value_idr', 8)} AS inventory_value_idr, avg(CAST(map_cost AS DOUBLE)) AS avg_map_cost,
  count(DISTINCT item_code) AS item_count,
  CAST(count_if(is_negative_inventory) AS BIGINT) AS negative_inventory_lines,
  CAST(count_if(is_zero_inventory) AS BIGINT) AS zero_inventory_lines,
  CAST(count_if(is_negative_value) AS BIGINT) AS negative_value_lines
FROM fact_inventory WHERE month IS NOT NULL GROUP BY ALL
"""

MONTHLY_INVENTORY_ROLLUP_SQL = f"""
WITH {FACT_INVENTORY_CTE}
{_ROLLUP}
ORDER BY company NULLS LAST, month, product_line, warehouse NULLS LAST
"""

MONTHLY_INVENTORY_SUMMARY_SQL = f"""
WITH {FACT_INVENTORY_CTE}, rollup AS ({_ROLLUP}),
latest AS (SELECT max(month) AS latest_month FROM rollup),
thresholds AS (
  SELECT quantile_cont(CAST(inventory_value_idr AS DOUBLE), 0.8) AS h,
    quantile_cont(CAST(on_hand_qty AS DOUBLE), 0.2) AS l
  FROM rollup, latest WHERE month = latest_month
)
SELECT rollup.*,
  coalesce(CAST(inventory_value_idr AS DOUBLE) >= h, false) AS is_high_value_inventory,
  coalesce(CAST(inventory_value_idr AS DOUBLE) >= h AND month = latest_month AND CAST(on_hand_qty AS DOUBLE) <= l, false)
    AS is_slow_moving_indicator
FROM rollup, latest, thresholds
ORDER BY company NULLS LAST, month, product_line, warehouse NULLS LAST
"""

INVENTORY_VALUE_BY_PRODUCT_LINE_SQL = f"""
WITH {FACT_INVENTORY_CTE}
SELECT product_line, {dsum('inventory_value_idr', 8)} AS inventory_value_idr FROM fact_inventory
WHERE month = (SELECT max(month) FROM fact_inventory)
GROUP BY product_line ORDER BY inventory_value_idr DESC, product_line
"""

TOP_INVENTORY_LINES_SQL = f"SELECT * FROM ({INVENTORY_VALUE_BY_PRODUCT_LINE_SQL}) AS v LIMIT 10"

TOP_INVENTORY_POSITIONS_SQL = f"""
SELECT * FROM ({MONTHLY_INVENTORY_SUMMARY_SQL}) AS s
ORDER BY inventory_value_idr DESC, company NULLS LAST, month NULLS LAST, product_family NULLS LAST,
  product_line NULLS LAST, warehouse NULLS LAST
LIMIT 10
"""


def _aging_summary(cte: str, fact: str, label: str) -> str:
    return f"""
WITH {cte}
SELECT company, aging_bucket, {dsum('outstanding')} AS outstanding, {dsum('overdue_amount')} AS overdue_amount,
  {dsum('current_or_future_amount')} AS current_or_future_amount,
  count(DISTINCT CASE WHEN outstanding > 0 THEN inv_number END) AS document_count,
  count(DISTINCT CASE WHEN outstanding > 0 THEN card_name END) AS counterparty_count,
  count(*) AS record_count, '{label}' AS "table"
FROM {fact} GROUP BY company, aging_bucket
ORDER BY {bucket_order('aging_bucket')}, company NULLS LAST, aging_bucket
"""


def _top_overdue(cte: str, fact: str, label: str) -> str:
    return f"""
WITH {cte}
SELECT company, card_name AS {label}, {dsum('overdue_amount')} AS overdue_amount, {dsum('outstanding')} AS outstanding,
  max(days_overdue) AS max_days_overdue, count(DISTINCT inv_number) AS overdue_documents
FROM {fact} WHERE overdue_amount > 0 GROUP BY ALL
ORDER BY company NULLS LAST, overdue_amount DESC, {label} NULLS LAST
"""


AR_AGING_SUMMARY_SQL = _aging_summary(FACT_AR_CTE, "fact_ar", "AR")
AP_AGING_SUMMARY_SQL = _aging_summary(FACT_AP_CTE, "fact_ap", "AP")
TOP_CUSTOMERS_OVERDUE_AR_SQL = _top_overdue(FACT_AR_CTE, "fact_ar", "customer")
TOP_SUPPLIERS_OVERDUE_AP_SQL = _top_overdue(FACT_AP_CTE, "fact_ap", "supplier")
OVERDUE_AR_PREVIEW_SQL = f"SELECT * FROM ({TOP_CUSTOMERS_OVERDUE_AR_SQL}) AS t LIMIT 10"

AGING_BUCKET_TOTALS_SQL = f"""
WITH {FACT_AR_CTE}, {FACT_AP_CTE},
both_ledgers AS (
  SELECT 'AR' AS "table", aging_bucket, outstanding FROM fact_ar
  UNION ALL SELECT 'AP', aging_bucket, outstanding FROM fact_ap
)
SELECT "table", aging_bucket, CAST({bucket_order('aging_bucket')} AS INTEGER) AS bucket_order,
  {dsum('outstanding')} AS outstanding
FROM both_ledgers GROUP BY "table", aging_bucket
ORDER BY "table", bucket_order, aging_bucket
"""

_LEDGER = """SELECT '{label}' AS ledger, {total} AS total_outstanding,
  CAST(coalesce(sum(CASE WHEN is_overdue THEN outstanding END), 0) AS DECIMAL(38,4)) AS overdue,
  {current} AS current_or_future FROM {fact}"""

LEDGER_BALANCES_SQL = f"""
WITH {FACT_AR_CTE}, {FACT_AP_CTE}
{_LEDGER.format(label='AR', fact='fact_ar', total=dsum('outstanding'), current=dsum('current_or_future_amount'))}
UNION ALL
{_LEDGER.format(label='AP', fact='fact_ap', total=dsum('outstanding'), current=dsum('current_or_future_amount'))}
"""

_PERIOD = f"""
SELECT min(inv_date) AS period_start, max(inv_date) AS period_end,
  CAST(CASE WHEN max(inv_date) IS NULL THEN 365 ELSE greatest(max(inv_date) - min(inv_date) + 1, 1) END AS INTEGER) AS period_days,
  {dsum('total_idr')} AS revenue_idr, {dsum('cogs_idr', 8)} AS cogs_idr
FROM fact_sales
"""

SALES_PERIOD_SQL = f"WITH {FACT_SALES_CTE} {_PERIOD}"

_AVG_INVENTORY = """
SELECT count(*) AS months, coalesce(avg(CAST(coalesce(v, 0) AS DOUBLE)), 0.0) AS average_inventory_idr
FROM (SELECT month, sum(inventory_value_idr) AS v FROM fact_inventory WHERE month IS NOT NULL GROUP BY month) AS m
"""

AVERAGE_INVENTORY_SQL = f"WITH {FACT_INVENTORY_CTE} {_AVG_INVENTORY}"


def _days(num: str, den: str) -> str:
    return f"({ratio(num, den)} * CAST(period_days AS DOUBLE))"


WORKING_CAPITAL_KPIS_SQL = f"""
WITH {FACT_SALES_CTE}, {FACT_INVENTORY_CTE}, {FACT_AR_CTE}, {FACT_AP_CTE},
p AS ({_PERIOD}), i AS ({_AVG_INVENTORY}),
ar AS (SELECT sum(outstanding) AS t, sum(CASE WHEN is_overdue THEN outstanding END) AS o,
         sum(current_or_future_amount) AS c FROM fact_ar),
ap AS (SELECT sum(outstanding) AS t, sum(CASE WHEN is_overdue THEN outstanding END) AS o,
         sum(current_or_future_amount) AS c FROM fact_ap),
k AS (
  SELECT period_start, period_end, period_days, CAST(revenue_idr AS DOUBLE) AS revenue_idr,
    CAST(cogs_idr AS DOUBLE) AS cogs_idr, average_inventory_idr,
    CAST(coalesce(ar.t, 0) AS DOUBLE) AS total_ar_outstanding, CAST(coalesce(ap.t, 0) AS DOUBLE) AS total_ap_outstanding,
    CAST(coalesce(ar.o, 0) AS DOUBLE) AS overdue_ar, CAST(coalesce(ap.o, 0) AS DOUBLE) AS overdue_ap,
    CAST(coalesce(ar.c, 0) AS DOUBLE) AS current_or_future_ar, CAST(coalesce(ap.c, 0) AS DOUBLE) AS current_or_future_ap
  FROM p, i, ar, ap
)
SELECT *, dio_days + dso_days - dpo_days AS cash_conversion_cycle_days, '{KPI_ASSUMPTION}' AS assumption FROM (
  SELECT *, {_days('total_ar_outstanding', 'revenue_idr')} AS dso_days,
    {_days('total_ap_outstanding', 'cogs_idr')} AS dpo_days,
    {_days('average_inventory_idr', 'cogs_idr')} AS dio_days
  FROM k
) AS r
"""

_EXEC_ROWS = [
    ("Revenue IDR", "revenue_idr", "IDR"), ("Estimated COGS IDR", "cogs_idr", "IDR"),
    ("Total AR Outstanding", "total_ar_outstanding", "IDR"), ("Total AP Outstanding", "total_ap_outstanding", "IDR"),
    ("Overdue AR", "overdue_ar", "IDR"), ("Overdue AP", "overdue_ap", "IDR"),
    ("DSO Estimate", "dso_days", "Days"), ("DPO Estimate", "dpo_days", "Days"),
    ("DIO Estimate", "dio_days", "Days"), ("Cash Conversion Cycle", "cash_conversion_cycle_days", "Days"),
]

EXECUTIVE_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i} AS INTEGER) AS seq, '{m}' AS metric, {c} AS value, '{u}' AS unit FROM ({WORKING_CAPITAL_KPIS_SQL}) AS w"
    for i, (m, c, u) in enumerate(_EXEC_ROWS, start=1)
)

WORKING_CAPITAL_DAYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS metric, {c} AS days FROM ({WORKING_CAPITAL_KPIS_SQL}) AS w"
    for m, c in (("DSO", "dso_days"), ("DPO", "dpo_days"), ("DIO", "dio_days"), ("CCC", "cash_conversion_cycle_days"))
)
