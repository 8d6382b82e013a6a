"""DuckDB SQL that states what the individual data-quality checks return.

Independent of the Spark checks: the column lists below are restated from the
check definitions, and every count is a plain SQL aggregate over the cleaned
tables of ``clean_sql``.  The full report adds descriptions of the job's own
wording, so it has no statement here.
"""

from __future__ import annotations

from ledgerlens.operators.clean_sql import (
    AGING_COLS,
    DIM_PRODUCT_CTE,
    FACT_AP_CTE,
    FACT_AR_CTE,
    FACT_INVENTORY_CTE,
    FACT_PURCHASES_CTE,
    FACT_SALES_CTE,
    INVENTORY_COLS,
    PRODUCT_COLS,
    PURCHASE_COLS,
    SALES_COLS,
)


def _names(cols) -> list[str]:
    return [name for _, name, _ in cols]


CLEANED_COLUMNS = {
    "fact_sales": _names(SALES_COLS) + ["product_family", "product_line", "month", "cogs_idr", "gross_profit_idr",
                                        "gross_margin_pct"],
    "fact_purchases": _names(PURCHASE_COLS) + ["product_family", "product_line", "month", "purchase_lead_time_days",
                                               "delivery_delay_days", "has_actual_delivery_date", "is_late_delivery"],
    "fact_inventory": _names(INVENTORY_COLS) + ["product_family", "product_line", "month", "inventory_value_idr",
                                                "is_negative_inventory", "is_zero_inventory", "is_negative_value"],
    "dim_product": _names(PRODUCT_COLS) + ["product_family", "product_line", "source_row"],
    "fact_ar": _names(AGING_COLS) + ["source_aging_bucket", "is_overdue", "aging_status", "current_or_future_amount",
                                     "overdue_amount", "invoice_month", "due_month"],
}
CLEANED_COLUMNS["fact_ap"] = CLEANED_COLUMNS["fact_ar"]

CTES = {
    "fact_sales": FACT_SALES_CTE, "fact_purchases": FACT_PURCHASES_CTE, "fact_inventory": FACT_INVENTORY_CTE,
    "dim_product": DIM_PRODUCT_CTE, "fact_ar": FACT_AR_CTE, "fact_ap": FACT_AP_CTE,
}

KEYS = {
    "fact_sales": ["company", "inv_date", "cust_name", "item_code", "quantity", "total_idr"],
    "fact_purchases": ["company", "po_number", "item_code", "doc_date"],
    "fact_inventory": ["company", "movement_date", "item_code", "warehouse"],
    "dim_product": ["company", "item_code"],
    "fact_ar": ["company", "inv_number", "card_name"],
    "fact_ap": ["company", "inv_number", "card_name"],
}

DATES = {
    "fact_sales": ["inv_date"],
    "fact_purchases": ["doc_date", "expected_deliv_date", "actual_deliv_date"],
    "fact_inventory": ["movement_date"],
    "fact_ar": ["inv_date", "inv_due_date"],
    "fact_ap": ["inv_date", "inv_due_date"],
}

NEGATIVES = {
    "fact_sales": ["quantity", "total_usd", "total_idr"],
    "fact_purchases": ["quantity", "price_usd"],
    "fact_inventory": ["on_hand_qty", "inventory_value_idr"],
    "fact_ar": ["doc_total", "paid_to_date", "outstanding"],
    "fact_ap": ["doc_total", "paid_to_date", "outstanding"],
}


def _row(table: str, check: str, count: str, keep_zero: bool = True) -> str:
    status = "CASE WHEN c = 0 THEN 'PASS' ELSE 'WARN' END"
    where = "" if keep_zero else " WHERE c > 0"
    return (f"SELECT '{table}' AS table_name, '{check}' AS check_name, 'medium' AS severity, {status} AS status,"
            f" CAST(n AS BIGINT) AS records_checked, CAST(c AS BIGINT) AS issue_count,"
            f" CASE WHEN n = 0 THEN 0.0 ELSE CAST(c AS DOUBLE) / CAST(n AS DOUBLE) END AS issue_rate"
            f" FROM (SELECT count(*) AS n, count_if({count}) AS c FROM {table}) AS a{where}")


def _union(rows: list[str], tables: list[str]) -> str:
    ctes = ", ".join(CTES[t].replace(" AS (", " AS MATERIALIZED (", 1) for t in tables)
    return f"WITH {ctes}\n" + "\nUNION ALL\n".join(rows) + "\nORDER BY table_name, check_name"


DQ_MISSING_VALUES_SQL = _union(
    [_row(t, f"missing_values:{c}", f"{c} IS NULL", keep_zero=False) for t, cols in CLEANED_COLUMNS.items() for c in cols],
    list(CLEANED_COLUMNS),
)

DQ_INVALID_DATES_SQL = _union(
    [_row(t, f"invalid_or_missing_date:{c}", f"{c} IS NULL") for t, cols in DATES.items() for c in cols],
    list(DATES),
)

DQ_NEGATIVE_VALUES_SQL = _union(
    [_row(t, f"negative_values:{c}", f"{c} < 0") for t, cols in NEGATIVES.items() for c in cols],
    list(NEGATIVES),
)


def _mismatch(actual: str, expected: str, floor: str) -> str:
    return f"coalesce(abs({actual} - ({expected})) > greatest({floor}, 0.02 * abs({expected})), false)"


_SALES_EXPECTED_USD = "CAST(CAST(quantity AS DECIMAL(19,4)) * price_usd AS DECIMAL(30,8))"
_SALES_EXPECTED_IDR = "CAST(CAST(quantity AS DECIMAL(19,4)) * price_idr AS DECIMAL(30,8))"

DQ_SALES_RECONCILIATION_SQL = _union([
    _row("fact_sales", "sales_total_usd_reconciliation", _mismatch("total_usd", _SALES_EXPECTED_USD, "1")),
    _row("fact_sales", "sales_total_idr_reconciliation", _mismatch("total_idr", _SALES_EXPECTED_IDR, "1000")),
], ["fact_sales"])

DQ_AGING_RECONCILIATION_SQL = _union([
    _row(t, "outstanding_reconciliation", _mismatch("outstanding", "doc_total - paid_to_date", "1000"))
    for t in ("fact_ar", "fact_ap")
], ["fact_ar", "fact_ap"])


def _dup_row(table: str) -> str:
    keys = ", ".join(KEYS[table])
    return (f"SELECT '{table}' AS table_name, 'duplicate_key_check' AS check_name, 'medium' AS severity,"
            f" CASE WHEN c = 0 THEN 'PASS' ELSE 'WARN' END AS status, CAST(n AS BIGINT) AS records_checked,"
            f" CAST(c AS BIGINT) AS issue_count,"
            f" CASE WHEN n = 0 THEN 0.0 ELSE CAST(c AS DOUBLE) / CAST(n AS DOUBLE) END AS issue_rate"
            f" FROM (SELECT coalesce(sum(k), 0) AS n, coalesce(sum(CASE WHEN k > 1 THEN k ELSE 0 END), 0) AS c"
            f" FROM (SELECT count(*) AS k FROM {table} GROUP BY {keys}) AS g) AS a")


DQ_DUPLICATE_KEYS_SQL = _union([_dup_row(t) for t in KEYS], list(KEYS))


def _coverage(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, i.company, CAST(count(*) AS BIGINT) AS items,
  CAST(count(*) FILTER (WHERE m.company IS NULL AND m.item_code IS NULL) AS BIGINT) AS items_without_master,
  CAST(sum(i.lines) AS BIGINT) AS lines,
  CAST(coalesce(sum(i.lines) FILTER (WHERE m.company IS NULL AND m.item_code IS NULL), 0) AS BIGINT) AS lines_without_master
FROM (SELECT company, item_code, count(*) AS lines FROM {table} GROUP BY ALL) AS i
LEFT JOIN (SELECT DISTINCT company, item_code FROM dim_product) AS m
  ON i.company IS NOT DISTINCT FROM m.company AND i.item_code = m.item_code
GROUP BY i.company
"""


ITEM_MASTER_COVERAGE_SQL = (
    f"WITH {FACT_SALES_CTE}, {FACT_PURCHASES_CTE}, {FACT_INVENTORY_CTE}, {DIM_PRODUCT_CTE}\n"
    + "\nUNION ALL\n".join(_coverage(t) for t in ("fact_sales", "fact_purchases", "fact_inventory"))
    + "\nORDER BY table_name, company NULLS LAST"
)
