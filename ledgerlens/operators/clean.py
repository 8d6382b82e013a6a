"""Cleaning raw exports into typed facts and the product dimension.

Each cleaner is one ``select`` that normalizes headers and parses every column,
one ``distinct`` over the parsed columns (time of day still included), then one
projection that cuts timestamps to dates and derives the business columns.
The ``distinct`` is the only shuffle; it hashes whole rows, so a hot customer
or item cannot skew it, and its partial aggregation collapses copies that sit
near their originals before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.aging import aging_bucket
from ledgerlens.functions.arith import day_difference, safe_divide
from ledgerlens.functions.headers import standardize_columns
from ledgerlens.functions.hierarchy import month_start, product_family, product_line
from ledgerlens.functions.parsing import (
    MONEY_TYPE,
    datetime_from_clean,
    number_from_stripped,
    strip_number,
    to_calendar_date,
)
from ledgerlens.functions.text import null_text_tokens, strip_whitespace

TEXT, NUMBER, DATE = "text", "number", "date"

ITEM_COLUMNS = (
    ("item_group", TEXT), ("item_category", TEXT), ("parent_code", TEXT),
    ("parent_name", TEXT), ("item_code", TEXT), ("item_name", TEXT),
)

SALES_SPEC = (
    ("company", TEXT), ("inv_date", DATE), ("cust_name", TEXT), *ITEM_COLUMNS,
    ("quantity", NUMBER), ("price_usd", NUMBER), ("total_usd", NUMBER),
    ("price_idr", NUMBER), ("total_idr", NUMBER), ("moving_avg_cost", NUMBER),
)

PURCHASES_SPEC = (
    ("company", TEXT), ("po_number", NUMBER), ("doc_date", DATE), ("expected_deliv_date", DATE),
    ("actual_deliv_date", DATE), ("card_name", TEXT), ("itms_grp_nam", TEXT),
    ("item_category", TEXT), ("parent_code", TEXT), ("parent_name", TEXT), ("item_code", TEXT),
    ("item_name", TEXT), ("quantity", NUMBER), ("doc_currency", TEXT), ("doc_price", NUMBER),
    ("doc_rate", NUMBER), ("exc_rate", NUMBER), ("price_usd", NUMBER),
)

INVENTORY_SPEC = (
    ("company", TEXT), ("movement_date", DATE), *ITEM_COLUMNS, ("warehouse", TEXT),
    ("on_hand_qty", NUMBER), ("map_cost", NUMBER), ("trans_value", NUMBER),
)

PRODUCTS_SPEC = (
    ("company", TEXT), *ITEM_COLUMNS, ("invntry_uom", TEXT), ("avg_cost", NUMBER),
)

AGING_SPEC = (
    ("company", TEXT), ("card_name", TEXT), ("inv_number", TEXT), ("inv_date", DATE),
    ("inv_due_date", DATE), ("payment_date_1", DATE), ("payment_date_2", DATE),
    ("pymnt_group", TEXT), ("extra_days", NUMBER), ("days_overdue", NUMBER),
    ("aging_bucket", TEXT), ("doc_total", NUMBER), ("paid_to_date", NUMBER), ("outstanding", NUMBER),
)

#: The columns that cleaning reads of each export, and as what.
EXPORT_SPECS = {
    "sales": SALES_SPEC, "purchases": PURCHASES_SPEC, "inventory": INVENTORY_SPEC,
    "products": PRODUCTS_SPEC, "ar": AGING_SPEC, "ap": AGING_SPEC,
}


def date_columns(dataset: str) -> set[str]:
    return {name for name, kind in EXPORT_SPECS[dataset] if kind == DATE}


WIDE_MONEY = "decimal(38,8)"


def parse_export(raw: DataFrame, spec, table: str, number_type: str = MONEY_TYPE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Normalize headers and parse the declared columns; dates keep their time of day.

    Three projections, so each regular expression runs once per cell and the
    later steps refer to plain columns: strip white space (and commas in
    numbers), then null the empty tokens and cast numbers, then read dates.
    Catalyst keeps the projections apart because the stripped values are
    referenced several times.
    """
    df = standardize_columns(raw, table)
    kept = [F.col(c) for c in keep]
    stripped = df.select(*kept, *[
        (strip_number(name) if kind == NUMBER else strip_whitespace(name)).alias(name) for name, kind in spec])
    typed = stripped.select(*kept, *[
        (number_from_stripped(name, number_type) if kind == NUMBER else null_text_tokens(name)).alias(name)
        for name, kind in spec])
    return typed.select(*kept, *[
        (datetime_from_clean(name) if kind == DATE else F.col(name)).alias(name) for name, kind in spec])


def _dates_to_calendar(df: DataFrame, spec) -> DataFrame:
    dates = {name: to_calendar_date(name) for name, kind in spec if kind == DATE}
    return df.withColumns(dates) if dates else df


def clean_sales(raw: DataFrame, number_type: str = MONEY_TYPE) -> DataFrame:
    """Typed, de-duplicated sales lines with hierarchy, month, cost of goods and gross profit.

    Negative lines are returns and stay.
    """
    return derive_sales(parse_export(raw, SALES_SPEC, "sales_hist", number_type).distinct())


def derive_sales(parsed: DataFrame) -> DataFrame:
    """Cut parsed sales timestamps to dates and add the hierarchy, month, cost and margin columns."""
    df = _dates_to_calendar(parsed, SALES_SPEC)
    family = product_family("item_category", "item_group")
    cost = F.col("quantity") * F.col("moving_avg_cost")
    return df.withColumns({
        "product_family": family,
        "product_line": product_line("parent_name", family),
        "month": month_start("inv_date"),
        "cogs_idr": cost.cast(WIDE_MONEY),
        # Less the product itself: less the widened cost, Spark would drop the last decimal.
        "gross_profit_idr": (F.col("total_idr") - cost).cast(WIDE_MONEY),
    }).withColumn("gross_margin_pct", safe_divide("gross_profit_idr", "total_idr"))


def clean_purchases(raw: DataFrame, number_type: str = MONEY_TYPE) -> DataFrame:
    """Typed purchase lines with lead time, delivery delay and late-delivery flags.

    The purchase export names the item group ``ItmsGrpNam``; it is the family fallback.
    """
    return derive_purchases(parse_export(raw, PURCHASES_SPEC, "purch_orders", number_type).distinct())


def derive_purchases(parsed: DataFrame) -> DataFrame:
    """Cut parsed purchase timestamps to dates and add the hierarchy, month, lead time and delay columns."""
    df = _dates_to_calendar(parsed, PURCHASES_SPEC)
    family = product_family("item_category", "itms_grp_nam")
    delay = day_difference("actual_deliv_date", "expected_deliv_date")
    delivered = F.col("actual_deliv_date").isNotNull()
    return df.withColumns({
        "product_family": family,
        "product_line": product_line("parent_name", family),
        "month": month_start("doc_date"),
        "purchase_lead_time_days": day_difference("actual_deliv_date", "doc_date"),
        "delivery_delay_days": delay,
        "has_actual_delivery_date": delivered,
        "is_late_delivery": F.coalesce(delivered & (delay > F.lit(0)), F.lit(False)),
    })


def clean_inventory(raw: DataFrame, number_type: str = MONEY_TYPE) -> DataFrame:
    """Typed stock positions with value and negative, zero and negative-value flags.

    ``trans_value`` is carried but never used: value is quantity times moving average cost.
    """
    return derive_inventory(parse_export(raw, INVENTORY_SPEC, "inventory_snap", number_type).distinct())


def derive_inventory(parsed: DataFrame) -> DataFrame:
    """Cut parsed stock timestamps to dates and add the hierarchy, month, value and flag columns."""
    df = _dates_to_calendar(parsed, INVENTORY_SPEC)
    family = product_family("item_category", "item_group")
    qty = F.col("on_hand_qty")
    value = (qty * F.col("map_cost")).cast(WIDE_MONEY)
    return df.withColumns({
        "product_family": family,
        "product_line": product_line("parent_name", family),
        "month": month_start("movement_date"),
        "inventory_value_idr": value,
        "is_negative_inventory": F.coalesce(qty < F.lit(0), F.lit(False)),
        "is_zero_inventory": F.coalesce(qty == F.lit(0), F.lit(True)),
        "is_negative_value": F.coalesce(value < F.lit(0), F.lit(False)),
    })


def clean_products(raw: DataFrame, number_type: str = MONEY_TYPE) -> DataFrame:
    """One row per (company, item_code): the last row in export order.

    Exact copies (all data columns equal) collapse first to their earliest
    ``source_row``, so rows A, B, A of one key give B.  Both steps are
    aggregations with map-side combining, not sorts: ``min`` per data row, then
    ``max_by`` per key.
    """
    return latest_products(product_rows(raw, number_type))


def product_rows(raw: DataFrame, number_type: str = MONEY_TYPE) -> DataFrame:
    """The distinct parsed rows of the product master, each with the place of its first copy."""
    parsed = parse_export(raw, PRODUCTS_SPEC, "master_product", number_type, keep=("source_row",))
    return parsed.groupBy(*(name for name, _ in PRODUCTS_SPEC)).agg(F.min("source_row").alias("source_row"))


def latest_products(rows: DataFrame, *order: str) -> DataFrame:
    """The last row of each company and item, by the ``order`` columns and then its place in the export."""
    data_cols = [name for name, _ in PRODUCTS_SPEC]
    place = F.struct(*order, "source_row") if order else F.col("source_row")
    latest = rows.groupBy("company", "item_code").agg(F.max_by(F.struct(*data_cols, "source_row"), place).alias("r")).select("r.*")
    family = product_family("item_category", "item_group")
    return latest.select(
        *data_cols,
        family.alias("product_family"),
        product_line("parent_name", family).alias("product_line"),
        F.col("source_row").cast("long").alias("source_row"),
    )


def clean_aging(raw: DataFrame, table: str, number_type: str = MONEY_TYPE) -> DataFrame:
    """Receivables or payables aging detail, re-bucketed and split into overdue and current.

    Repeated invoice numbers stay as separate rows.  A row with no day count is
    bucketed by its source label but is never overdue.
    """
    df = _dates_to_calendar(parse_export(raw, AGING_SPEC, table, number_type).distinct(), AGING_SPEC)
    days = F.col("days_overdue")
    overdue = F.coalesce(days > F.lit(0), F.lit(False))
    zero = F.lit(0).cast(number_type)
    out = df.withColumns({
        "source_aging_bucket": F.col("aging_bucket"),
        "aging_bucket": aging_bucket(days, F.col("aging_bucket")),
        "is_overdue": overdue,
    })
    return out.withColumns({
        "aging_status": F.when(overdue, F.lit("Overdue")).otherwise(F.lit("Current/Future")),
        "current_or_future_amount": F.when(overdue, zero).otherwise(F.col("outstanding")).cast(number_type),
        "overdue_amount": F.when(overdue, F.col("outstanding")).otherwise(zero).cast(number_type),
        "invoice_month": month_start("inv_date"),
        "due_month": month_start("inv_due_date"),
    })


def clean_receivables(raw: DataFrame, number_type: str = MONEY_TYPE) -> DataFrame:
    return clean_aging(raw, "ar_aging_det", number_type)


def clean_payables(raw: DataFrame, number_type: str = MONEY_TYPE) -> DataFrame:
    return clean_aging(raw, "ap_aging_det", number_type)


# Cleaned table name, raw dataset and cleaner, in publishing order.
CLEANED_TABLES = (
    ("fact_sales", "sales", clean_sales),
    ("fact_purchases", "purchases", clean_purchases),
    ("fact_inventory", "inventory", clean_inventory),
    ("dim_product", "products", clean_products),
    ("fact_ar", "ar", clean_receivables),
    ("fact_ap", "ap", clean_payables),
)


def clean_exports(raw: dict[str, DataFrame], number_type: str = MONEY_TYPE) -> dict[str, DataFrame]:
    """All six raw exports to their cleaned tables, as lazy DataFrames."""
    return {name: fn(raw[ds], number_type) for name, ds, fn in CLEANED_TABLES if ds in raw}
