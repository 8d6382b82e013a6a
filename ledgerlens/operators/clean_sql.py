"""DuckDB SQL that states what each cleaner returns, over the raw exports as views.

These statements are an independent second implementation of the cleaning
rules, used by the tests to check the Spark cleaners row for row.  Each
``CLEAN_*_SQL`` constant is a complete query over the raw view of the same
export (``sales_hist``, ``purch_orders``, ...); the ``*_CTE`` constants wrap
them for reuse in report queries.
"""

from __future__ import annotations

# Unicode White_Space, in RE2 syntax (the same class the Spark cleaners use).
WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
NUMBER_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
ISO_DATE_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_DATETIME_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?"
US_DATE_RE = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
COMPACT_DATE_RE = r"([0-9]{4})([0-9]{2})([0-9]{2})"
SHEET_NULLS = "'', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>'"


def q(identifier: str) -> str:
    return '"' + identifier + '"'


def raw(header: str) -> str:
    """A raw cell with spreadsheet null tokens read as null."""
    c = q(header)
    return f"(CASE WHEN {c} IN ({SHEET_NULLS}) THEN NULL ELSE CAST({c} AS VARCHAR) END)"


def text(header: str) -> str:
    t = f"regexp_replace({raw(header)}, '^{WS}+|{WS}+$', '', 'g')"
    return f"(CASE WHEN {t} IN ('', 'nan', 'None') THEN NULL ELSE {t} END)"


def number(header: str) -> str:
    s = f"regexp_replace({raw(header)}, '[,]|{WS}', '', 'g')"
    return f"(CASE WHEN regexp_full_match({s}, '{NUMBER_RE}') THEN TRY_CAST({s} AS DECIMAL(18,4)) END)"


def datetime(header: str) -> str:
    s = text(header)
    serial = f"TRY_CAST({s} AS DECIMAL(22,10))"
    us = (f"regexp_extract({s}, '^{US_DATE_RE}$', 3) || '-' || lpad(regexp_extract({s}, '^{US_DATE_RE}$', 1), 2, '0')"
          f" || '-' || lpad(regexp_extract({s}, '^{US_DATE_RE}$', 2), 2, '0')")
    compact = f"substr({s}, 1, 4) || '-' || substr({s}, 5, 2) || '-' || substr({s}, 7, 2)"
    return (
        "(CASE"
        f" WHEN regexp_full_match({s}, '{NUMBER_RE}') AND {serial} BETWEEN 1 AND 80000"
        f" THEN TIMESTAMP '1899-12-30 00:00:00'"
        f" + to_microseconds(CAST(round({serial} * CAST(86400000000 AS DECIMAL(12,0))) AS BIGINT))"
        f" WHEN regexp_full_match({s}, '{ISO_DATE_RE}') OR regexp_full_match({s}, '{ISO_DATETIME_RE}')"
        f" THEN TRY_CAST({s} AS TIMESTAMP)"
        f" WHEN regexp_full_match({s}, '{US_DATE_RE}') THEN TRY_CAST({us} AS TIMESTAMP)"
        f" WHEN regexp_full_match({s}, '{COMPACT_DATE_RE}') THEN TRY_CAST({compact} AS TIMESTAMP)"
        " END)"
    )


def _parsed(columns: list[tuple[str, str, str]]) -> str:
    kinds = {"text": text, "number": number, "date": datetime}
    return ",\n  ".join(f"{kinds[kind](rawh)} AS {name}" for rawh, name, kind in columns)


def _dates(columns: list[tuple[str, str, str]]) -> str:
    return ", ".join(f"CAST({name} AS DATE) AS {name}" if kind == "date" else name for _, name, kind in columns)


ITEM = [("ItemGroup", "item_group", "text"), ("ItemCategory", "item_category", "text"),
        ("ParentCode", "parent_code", "text"), ("ParentName", "parent_name", "text"),
        ("ItemCode", "item_code", "text"), ("ItemName", "item_name", "text")]

SALES_COLS = [("Company", "company", "text"), ("InvDate", "inv_date", "date"), ("CustName", "cust_name", "text"),
              *ITEM, ("Quantity", "quantity", "number"), ("PriceUSD", "price_usd", "number"),
              ("TotalUSD", "total_usd", "number"), ("PriceIDR", "price_idr", "number"),
              ("TotalIDR", "total_idr", "number"), ("MovingAvgCost", "moving_avg_cost", "number")]

PURCHASE_COLS = [("Company", "company", "text"), ("PONumber", "po_number", "number"),
                 ("DocDate", "doc_date", "date"), ("ExpectedDelivDate", "expected_deliv_date", "date"),
                 ("ActualDelivDate", "actual_deliv_date", "date"), ("CardName", "card_name", "text"),
                 ("ItmsGrpNam", "itms_grp_nam", "text"), ("ItemCategory", "item_category", "text"),
                 ("ParentCode", "parent_code", "text"), ("ParentName", "parent_name", "text"),
                 ("ItemCode", "item_code", "text"), ("ItemName", "item_name", "text"),
                 ("Quantity", "quantity", "number"), ("DocCurrency", "doc_currency", "text"),
                 ("DocPrice", "doc_price", "number"), ("DocRate", "doc_rate", "number"),
                 ("ExcRate", "exc_rate", "number"), ("PriceUSD", "price_usd", "number")]

INVENTORY_COLS = [("Company", "company", "text"), ("MovementDate", "movement_date", "date"), *ITEM,
                  ("Warehouse", "warehouse", "text"), ("OnHandQty", "on_hand_qty", "number"),
                  ("MAPCost", "map_cost", "number"), ("TransValue", "trans_value", "number")]

PRODUCT_COLS = [("Company", "company", "text"), *ITEM, ("InvntryUom", "invntry_uom", "text"),
                ("AvgCost", "avg_cost", "number")]

AGING_COLS = [("Company", "company", "text"), ("CardName", "card_name", "text"), ("InvNumber", "inv_number", "text"),
              ("InvDate", "inv_date", "date"), ("InvDueDate", "inv_due_date", "date"),
              ("PaymentDate_1", "payment_date_1", "date"), ("PaymentDate_2", "payment_date_2", "date"),
              ("PymntGroup", "pymnt_group", "text"), ("ExtraDays", "extra_days", "number"),
              ("DaysOverdue", "days_overdue", "number"), ("AgingBucket", "aging_bucket", "text"),
              ("DocTotal", "doc_total", "number"), ("PaidToDate", "paid_to_date", "number"),
              ("Oustanding", "outstanding", "number")]


def _deduped(table: str, columns) -> str:
    return f"SELECT {_dates(columns)} FROM (SELECT DISTINCT\n  {_parsed(columns)}\nFROM {table}) AS parsed"


CLEAN_SALES_SQL = f"""
SELECT *,
  CAST(total_idr - cogs_idr AS DECIMAL(38,8)) AS gross_profit_idr,
  CASE WHEN CAST(total_idr AS DOUBLE) = 0 THEN NULL
       ELSE CAST(CAST(total_idr - cogs_idr AS DECIMAL(38,8)) AS DOUBLE) / CAST(total_idr AS DOUBLE) END
    AS gross_margin_pct
FROM (
  SELECT *,
    coalesce(item_category, item_group, 'Unknown') AS product_family,
    coalesce(parent_name, item_category, item_group, 'Unknown') AS product_line,
    CAST(date_trunc('month', inv_date) AS DATE) AS month,
    CAST(CAST(quantity AS DECIMAL(19,4)) * moving_avg_cost AS DECIMAL(38,8)) AS cogs_idr
  FROM ({_deduped('sales_hist', SALES_COLS)}) AS d
) AS s
"""

CLEAN_PURCHASES_SQL = f"""
SELECT *,
  coalesce(item_category, itms_grp_nam, 'Unknown') AS product_family,
  coalesce(parent_name, item_category, itms_grp_nam, 'Unknown') AS product_line,
  CAST(date_trunc('month', doc_date) AS DATE) AS month,
  CAST(actual_deliv_date - doc_date AS INTEGER) AS purchase_lead_time_days,
  CAST(actual_deliv_date - expected_deliv_date AS INTEGER) AS delivery_delay_days,
  actual_deliv_date IS NOT NULL AS has_actual_delivery_date,
  coalesce(actual_deliv_date IS NOT NULL AND actual_deliv_date - expected_deliv_date > 0, false) AS is_late_delivery
FROM ({_deduped('purch_orders', PURCHASE_COLS)}) AS d
"""

CLEAN_INVENTORY_SQL = f"""
SELECT *,
  coalesce(on_hand_qty < 0, false) AS is_negative_inventory,
  coalesce(on_hand_qty = 0, true) AS is_zero_inventory,
  coalesce(inventory_value_idr < 0, false) AS is_negative_value
FROM (
  SELECT *,
    coalesce(item_category, item_group, 'Unknown') AS product_family,
    coalesce(parent_name, item_category, item_group, 'Unknown') AS product_line,
    CAST(date_trunc('month', movement_date) AS DATE) AS month,
    CAST(CAST(on_hand_qty AS DECIMAL(19,4)) * map_cost AS DECIMAL(38,8)) AS inventory_value_idr
  FROM ({_deduped('inventory_snap', INVENTORY_COLS)}) AS d
) AS s
"""

_PRODUCT_DATA = ", ".join(name for _, name, _ in PRODUCT_COLS)

CLEAN_PRODUCTS_SQL = f"""
WITH parsed AS (
  SELECT CAST(source_row AS BIGINT) AS source_row, {_parsed(PRODUCT_COLS)} FROM master_product
), first_copy AS (
  SELECT {_PRODUCT_DATA}, min(source_row) AS source_row FROM parsed GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY company, item_code ORDER BY source_row DESC) AS rn FROM first_copy
)
SELECT {_PRODUCT_DATA},
  coalesce(item_category, item_group, 'Unknown') AS product_family,
  coalesce(parent_name, item_category, item_group, 'Unknown') AS product_line,
  source_row
FROM ranked WHERE rn = 1
"""

# Label spellings after lower-casing and removing white space and "days".
LABEL_KEY = "replace(regexp_replace(lower({x}), '{ws}', '', 'g'), 'days', '')"


def label_bucket(x: str) -> str:
    key = LABEL_KEY.format(x=x, ws=WS)
    return (
        f"(CASE WHEN {x} IS NULL THEN 'Unknown'"
        f" WHEN {key} IN ('current', 'notdue', 'future', '0', '0-0') THEN 'Current'"
        f" WHEN {key} IN ('1-30', '1to30', '0-30') THEN '1-30'"
        f" WHEN {key} IN ('31-60', '31to60') THEN '31-60'"
        f" WHEN {key} IN ('61-90', '61to90') THEN '61-90'"
        f" WHEN {key} IN ('90+', '>90', '91+', '91plus', 'over90') THEN '90+'"
        f" ELSE {x} END)"
    )


def bucket_order(x: str) -> str:
    b = label_bucket(x)
    return (f"(CASE {b} WHEN 'Current' THEN 0 WHEN '1-30' THEN 1 WHEN '31-60' THEN 2"
            f" WHEN '61-90' THEN 3 WHEN '90+' THEN 4 ELSE 5 END)")


def _clean_aging(table: str) -> str:
    return f"""
SELECT company, card_name, inv_number, inv_date, inv_due_date, payment_date_1, payment_date_2, pymnt_group,
  extra_days, days_overdue,
  CASE WHEN days_overdue IS NULL THEN {label_bucket('aging_bucket')}
       WHEN days_overdue <= 0 THEN 'Current' WHEN days_overdue <= 30 THEN '1-30'
       WHEN days_overdue <= 60 THEN '31-60' WHEN days_overdue <= 90 THEN '61-90' ELSE '90+' END AS aging_bucket,
  doc_total, paid_to_date, outstanding,
  aging_bucket AS source_aging_bucket,
  coalesce(days_overdue > 0, false) AS is_overdue,
  CASE WHEN coalesce(days_overdue > 0, false) THEN 'Overdue' ELSE 'Current/Future' END AS aging_status,
  CASE WHEN coalesce(days_overdue > 0, false) THEN CAST(0 AS DECIMAL(18,4)) ELSE outstanding END
    AS current_or_future_amount,
  CASE WHEN coalesce(days_overdue > 0, false) THEN outstanding ELSE CAST(0 AS DECIMAL(18,4)) END AS overdue_amount,
  CAST(date_trunc('month', inv_date) AS DATE) AS invoice_month,
  CAST(date_trunc('month', inv_due_date) AS DATE) AS due_month
FROM ({_deduped(table, AGING_COLS)}) AS d
"""


CLEAN_RECEIVABLES_SQL = _clean_aging("ar_aging_det")
CLEAN_PAYABLES_SQL = _clean_aging("ap_aging_det")

FACT_SALES_CTE = f"fact_sales AS ({CLEAN_SALES_SQL})"
FACT_PURCHASES_CTE = f"fact_purchases AS ({CLEAN_PURCHASES_SQL})"
FACT_INVENTORY_CTE = f"fact_inventory AS ({CLEAN_INVENTORY_SQL})"
DIM_PRODUCT_CTE = f"dim_product AS ({CLEAN_PRODUCTS_SQL})"
FACT_AR_CTE = f"fact_ar AS ({CLEAN_RECEIVABLES_SQL})"
FACT_AP_CTE = f"fact_ap AS ({CLEAN_PAYABLES_SQL})"

AGING_LABEL_MAP_SQL = f"""
WITH labels AS (
  SELECT DISTINCT {text('AgingBucket')} AS source_label FROM ar_aging_det
  UNION SELECT DISTINCT {text('AgingBucket')} AS source_label FROM ap_aging_det
)
SELECT source_label, {label_bucket('source_label')} AS aging_bucket,
  CAST({bucket_order('source_label')} AS INTEGER) AS bucket_order
FROM labels ORDER BY bucket_order, source_label NULLS LAST
"""
