"""Data-quality checks over the cleaned tables.

Every check of one table is a conditional count in a single aggregation pass
(scan sharing); the duplicate-key check adds one ``groupBy`` on the key.  The
per-check counts are then reshaped into rows with ``inline``.  Nothing is
collected: the report is a DataFrame like any other.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.arith import tolerance_mismatch
from ledgerlens.functions.headers import standardize_columns
from ledgerlens.functions.parsing import datetime_from_clean, number_from_stripped, strip_number
from ledgerlens.functions.text import SHEET_NULL_TOKENS, strip_whitespace
from ledgerlens.operators.clean import EXPORT_SPECS, NUMBER, TEXT
from ledgerlens.operators.sales import SUM8

MEDIUM = "medium"

REPORT_COLUMNS = ("table_name", "check_name", "severity", "status", "records_checked", "issue_count",
                  "issue_rate", "details")

MISSING, DUPLICATE, DATES, NEGATIVE, SALES_RECON, AGING_RECON = (
    "missing", "duplicate", "dates", "negative", "sales_reconciliation", "aging_reconciliation")


@dataclass(frozen=True)
class TableChecks:
    """Which checks apply to one cleaned table."""
    keys: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    negatives: tuple[str, ...] = ()
    sales_reconciliation: bool = False
    aging_reconciliation: bool = False
    severity: dict[str, str] = field(default_factory=dict)


AGING_CHECKS = TableChecks(
    keys=("company", "inv_number", "card_name"),
    dates=("inv_date", "inv_due_date"),
    negatives=("doc_total", "paid_to_date", "outstanding"),
    aging_reconciliation=True,
)

DEFAULT_CHECKS: dict[str, TableChecks] = {
    "fact_sales": TableChecks(
        keys=("company", "inv_date", "cust_name", "item_code", "quantity", "total_idr"),
        dates=("inv_date",),
        negatives=("quantity", "total_usd", "total_idr"),
        sales_reconciliation=True,
    ),
    "fact_purchases": TableChecks(
        keys=("company", "po_number", "item_code", "doc_date"),
        dates=("doc_date", "expected_deliv_date", "actual_deliv_date"),
        negatives=("quantity", "price_usd"),
    ),
    "fact_inventory": TableChecks(
        keys=("company", "movement_date", "item_code", "warehouse"),
        dates=("movement_date",),
        negatives=("on_hand_qty", "inventory_value_idr"),
    ),
    "dim_product": TableChecks(keys=("company", "item_code")),
    "fact_ar": AGING_CHECKS,
    "fact_ap": AGING_CHECKS,
}

# Reconciliation tolerances: relative share and the absolute floor per currency.
RECONCILIATION_REL_TOL = 0.02
USD_FLOOR = 1.0
IDR_FLOOR = 1000.0


def check_status(issue_count: Column, severity: Column) -> Column:
    """PASS with no issues, else FAIL for high severity, else WARN."""
    return (F.when(issue_count == 0, F.lit("PASS"))
            .when(severity == F.lit("high"), F.lit("FAIL"))
            .otherwise(F.lit("WARN")))


def issue_rate(issue_count: Column, records: Column) -> Column:
    return F.coalesce(F.try_divide(issue_count.cast("double"), records.cast("double")), F.lit(0.0))


def _check(kind: str, name: str, fault: Column, details: str, severity: str, found: Column | None = None, expected: Column | None = None) -> tuple:
    """A check by its condition for a line at fault, with the value judged and the one it is compared with."""
    return kind, name, fault, details, severity, found, expected


def _table_check_columns(df: DataFrame, table: str, spec: TableChecks) -> list[tuple]:
    sev = spec.severity.get
    checks = []
    for c in df.columns:
        checks.append(_check(MISSING, f"missing_values:{c}", F.col(c).isNull(),
                             f"Null values in column {c}.", sev(MISSING, MEDIUM)))
    for c in spec.dates:
        if c in df.columns:
            checks.append(_check(DATES, f"invalid_or_missing_date:{c}", F.col(c).isNull(),
                                 f"Dates in {c} that are missing or could not be parsed.", sev(DATES, MEDIUM)))
    for c in spec.negatives:
        if c in df.columns:
            checks.append(_check(NEGATIVE, f"negative_values:{c}", F.col(c) < F.lit(0),
                                 f"Values below zero in {c}.", sev(NEGATIVE, MEDIUM), F.col(c)))
    if spec.sales_reconciliation:
        qty = F.col("quantity")
        for cur, floor in (("usd", USD_FLOOR), ("idr", IDR_FLOOR)):
            mismatch = tolerance_mismatch(F.col(f"total_{cur}"), qty * F.col(f"price_{cur}"),
                                          RECONCILIATION_REL_TOL, floor)
            checks.append(_check(
                SALES_RECON, f"sales_total_{cur}_reconciliation", mismatch,
                f"total_{cur} differs from quantity x price_{cur} by more than "
                f"{RECONCILIATION_REL_TOL:.0%} (floor {floor:g}).", sev(SALES_RECON, MEDIUM),
                F.col(f"total_{cur}"), qty * F.col(f"price_{cur}")))
    if spec.aging_reconciliation:
        expected = F.col("doc_total") - F.col("paid_to_date")
        mismatch = tolerance_mismatch(F.col("outstanding"), expected, RECONCILIATION_REL_TOL, IDR_FLOOR)
        checks.append(_check(
            AGING_RECON, "outstanding_reconciliation", mismatch,
            f"outstanding differs from doc_total - paid_to_date by more than "
            f"{RECONCILIATION_REL_TOL:.0%} (floor {IDR_FLOOR:g}).", sev(AGING_RECON, MEDIUM),
            F.col("outstanding"), expected))
    return checks


def table_checks(df: DataFrame, table: str, spec: TableChecks, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """The checks of one cleaned table as report rows (with an internal ``kind`` column).

    With ``kinds``, only those kinds of checks are computed at all.
    """
    checks = [c for c in _table_check_columns(df, table, spec) if kinds is None or c[0] in kinds]
    aggs = [F.count(F.lit(1)).alias("records_checked")]
    aggs += [F.count_if(fault).alias(f"c{i}") for i, (_, _, fault, *_) in enumerate(checks)]
    counts = df.agg(*aggs)
    structs = [
        F.struct(F.lit(kind).alias("kind"), F.lit(name).alias("check_name"), F.lit(severity).alias("severity"),
                 F.col(f"c{i}").cast("long").alias("issue_count"), F.lit(details).alias("details"))
        for i, (kind, name, _, details, severity, *_) in enumerate(checks)
    ]
    rows = None
    if structs:
        rows = counts.select(F.col("records_checked").cast("long").alias("records_checked"), F.inline(F.array(*structs)))
        rows = rows.where((F.col("kind") != F.lit(MISSING)) | (F.col("issue_count") > 0))
    present = [k for k in spec.keys if k in df.columns]
    if kinds is not None and DUPLICATE not in kinds:
        dup_row = None
    elif present:
        # The group counts add up to the row count, so one aggregation gives both numbers.
        dup = (
            df.groupBy(*present).count()
            .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("records_checked"),
                 F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0)).cast("long").alias("issue_count"))
        )
        dup_row = dup.select(
            "records_checked", F.lit(DUPLICATE).alias("kind"), F.lit("duplicate_key_check").alias("check_name"),
            F.lit(spec.severity.get(DUPLICATE, MEDIUM)).alias("severity"), "issue_count",
            F.lit(f"Rows whose key ({', '.join(present)}) occurs more than once; nulls compare equal.").alias("details"),
        )
    else:
        dup_row = counts.select(
            F.col("records_checked").cast("long"), F.lit(DUPLICATE).alias("kind"),
            F.lit("duplicate_key_check").alias("check_name"), F.lit("low").alias("severity"),
            F.lit(0).cast("long").alias("issue_count"), F.lit("No key column present; nothing to compare.").alias("details"),
        )
    parts = [p for p in (rows, dup_row) if p is not None]
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return out.select(
        F.lit(table).alias("table_name"), "check_name", "severity",
        check_status(F.col("issue_count"), F.col("severity")).alias("status"),
        "records_checked", "issue_count",
        issue_rate(F.col("issue_count"), F.col("records_checked")).alias("issue_rate"),
        "details", "kind",
    )


REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("check_name", T.StringType()),
    T.StructField("severity", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("records_checked", T.LongType()), T.StructField("issue_count", T.LongType()),
    T.StructField("issue_rate", T.DoubleType()), T.StructField("details", T.StringType()),
])


def _sort(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("status").asc(), F.col("severity").desc(), F.col("table_name").asc(),
                      F.col("check_name").asc())


def quality_checks(cleaned: dict[str, DataFrame], checks: dict[str, TableChecks] | None = None,
                   kinds: tuple[str, ...] | None = None) -> DataFrame | None:
    """Union of the checks of every cleaned table, optionally only some kinds; ``kind`` kept."""
    checks = DEFAULT_CHECKS if checks is None else checks
    parts = [table_checks(df, name, checks.get(name, TableChecks()), kinds) for name, df in cleaned.items()]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def data_quality_report(cleaned: dict[str, DataFrame], checks: dict[str, TableChecks] | None = None) -> DataFrame:
    """Every check over the cleaned tables, sorted by status, severity (desc), table and check.

    An empty suite gives one passing ``validation_suite`` row.
    """
    out = quality_checks(cleaned, checks)
    if out is None:
        return empty_suite_report(SparkSession.active())
    return _sort(out.select(*REPORT_COLUMNS))


def empty_suite_report(spark) -> DataFrame:
    """The report of a suite with no tables: one passing row."""
    return spark.createDataFrame(
        [("all_tables", "validation_suite", "low", "PASS", 0, 0, 0.0, "No tables were given to validate.")],
        REPORT_SCHEMA,
    )


def checks_of_kind(cleaned: dict[str, DataFrame], *kinds: str) -> DataFrame:
    """Only the given kinds of checks, without details, sorted by table and check."""
    out = quality_checks(cleaned, kinds=kinds)
    return out.select(*REPORT_COLUMNS[:-1]).orderBy("table_name", "check_name")


def top_quality_issues(report: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` most important results: FAIL, then WARN, then PASS, most issues first."""
    rank = F.when(F.col("status") == "FAIL", 0).when(F.col("status") == "WARN", 1).otherwise(2)
    return report.orderBy(rank, F.col("issue_count").desc(), F.col("table_name").asc(),
                          F.col("check_name").asc()).limit(n)


def item_master_coverage(facts: dict[str, DataFrame], dim_product: DataFrame) -> DataFrame:
    """Per fact table and company: items and lines, and how many have no product-master row.

    Lines are first reduced to one row per (company, item) with map-side
    combining, so a hot item costs one row per task; the anti-join against the
    product dimension then runs on distinct items only.  The dimension grows
    with the data, so the join strategy is left to Spark's size check.
    A null item code counts as an item without a master row.
    """
    keys = dim_product.select(F.col("company").alias("_m_company"), F.col("item_code").alias("_m_item")).distinct()
    parts = []
    for table, fact in facts.items():
        items = fact.groupBy("company", "item_code").agg(F.count(F.lit(1)).alias("lines"))
        missing = items.join(
            keys, items["company"].eqNullSafe(keys["_m_company"]) & (items["item_code"] == keys["_m_item"]),
            "left_anti")
        parts.append((table, items, missing))
    out = None
    for table, items, missing in parts:
        have = items.groupBy("company").agg(F.count(F.lit(1)).alias("items"), F.sum("lines").alias("lines"))
        lack = missing.groupBy("company").agg(F.count(F.lit(1)).alias("items_without_master"),
                                              F.sum("lines").alias("lines_without_master"))
        one = (have.join(lack, have["company"].eqNullSafe(lack["company"]), "left")
               .select(F.lit(table).alias("table_name"), have["company"],
                       have["items"].cast("long").alias("items"),
                       F.coalesce(lack["items_without_master"], F.lit(0)).cast("long").alias("items_without_master"),
                       have["lines"].cast("long").alias("lines"),
                       F.coalesce(lack["lines_without_master"], F.lit(0)).cast("long").alias("lines_without_master")))
        out = one if out is None else out.unionByName(one)
    return out.orderBy("table_name", F.col("company").asc_nulls_last())


def unreadable_values(raw: DataFrame, dataset: str, source_table: str) -> DataFrame:
    """The raw numbers and dates of an export that cleaning turns to null, and how many lines hold each.

    One pass over the export: each line gives a list of its own unreadable cells, which most lines leave empty.
    """
    spec = [(name, kind) for name, kind in EXPORT_SPECS[dataset] if kind != TEXT]
    named = standardize_columns(raw, source_table)
    trimmed = named.select(*(strip_whitespace(name).alias(name) for name, _ in spec))
    # The rules refer to plain columns, as in cleaning.
    stripped = trimmed.select("*", *(strip_number(name).alias(f"_{name}") for name, kind in spec if kind == NUMBER))

    def unreadable(name: str, kind: str) -> Column:
        parsed = number_from_stripped(f"_{name}") if kind == NUMBER else datetime_from_clean(name)
        lost = parsed.isNull() & ~F.col(name).isin(*SHEET_NULL_TOKENS)
        return F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("value_kind"), F.when(lost, F.col(name)).alias("raw_value"))

    cells = F.filter(F.array(*(unreadable(*c) for c in spec)), lambda x: x["raw_value"].isNotNull())
    return (stripped.select(F.explode(cells).alias("cell")).groupBy("cell.column_name", "cell.value_kind", "cell.raw_value")
            .agg(F.count("*").alias("line_count")).select(F.lit(source_table).alias("source_table"), "column_name", "value_kind", "raw_value", "line_count"))


#: What a line at fault is looked up by, and the columns that may hold it.
LINE_REFERENCES = {
    "company": (("company",), "string"), "partner": (("cust_name", "card_name"), "string"), "inv_number": (("inv_number",), "string"),
    "po_number": (("po_number",), "decimal(18,4)"), "item_code": (("item_code",), "string"),
    # The date of the line itself comes first; receivables and payables go by their invoice date.
    "line_date": (("inv_date", "doc_date", "movement_date"), "date"),
}


def issue_lines(df: DataFrame, table: str, spec: TableChecks) -> DataFrame:
    """The lines of one cleaned table behind every issue that ``table_checks`` counts, one row for each check that a line fails."""
    references = [next((F.col(c) for c in names if c in df.columns), F.lit(None)).cast(kind).alias(name) for name, (names, kind) in LINE_REFERENCES.items()]
    value = lambda c: (F.lit(None) if c is None else c).cast(SUM8)
    faults = [F.when(fault, F.struct(F.lit(name).alias("check_name"), value(found).alias("found_value"), value(expected).alias("expected_value")))
              for _, name, fault, _, _, found, expected in _table_check_columns(df, table, spec)]
    columns = ["check_name", *LINE_REFERENCES, "found_value", "expected_value"]
    rows = df.select(*references, F.inline(F.filter(F.array(*faults), lambda x: x.isNotNull()))).select(columns)
    keys = [k for k in spec.keys if k in df.columns]
    if keys:
        repeated = df.groupBy(*(F.col(k).alias(f"_{k}") for k in keys)).count().where("count > 1")
        same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
        copies = df.join(repeated, same, "left_semi").select(F.lit("duplicate_key_check").alias("check_name"), *references, value(None).alias("found_value"), value(None).alias("expected_value"))
        rows = rows.unionByName(copies)
    return rows.select(F.lit(table).alias("table_name"), *columns)


def quality_issue_lines(cleaned: dict[str, DataFrame]) -> DataFrame:
    """The lines behind all issues of the data-quality report."""
    return reduce(DataFrame.unionByName, (issue_lines(df, name, DEFAULT_CHECKS[name]) for name, df in cleaned.items()))
