"""The batch run: clean once, write the cleaned layer, build and publish every result.

Cleaning is the only step that touches raw lines more than once per table, so
the cleaned tables are written to ``processed/`` as Parquet and every report
reads them back.  The written layer cuts the lineage (an executor lost later
only recomputes from Parquet, not from the raw exports), and reports get column
pruning and predicate pushdown at the scan.  Each output is written with mode
``overwrite``, so a rerun after a stop replaces partial output and produces
the same files' content as an uninterrupted run.
"""

from __future__ import annotations

import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators import aging, clean, forecast, inventory, kpis, purchases, quality, sales
from ledgerlens.plans.cleaned_layer import CleanedLayer
from ledgerlens.session import checkpoint_root
from ledgerlens.sources.csv_tables import read_csv, write_csv
from ledgerlens.sources.exports import EXPORTS, MissingExportError, export_inventory, export_of_books, read_all_exports, scan_export_books
from ledgerlens.sources.staging import STAGING_TABLES, read_staging_table, staged, write_staging_table

PROCESSED = "processed"
TABLES = "tables"
DASHBOARD = "dashboard"

CLEANED_NAMES = tuple(name for name, _, _ in clean.CLEANED_TABLES)

REPORT_NAMES = (
    "monthly_product_sales", "monthly_sales_summary", "product_line_performance", "customer_performance",
    "purchase_supplier_product", "purchase_price_trend", "late_delivery_categories", "monthly_inventory_summary",
    "ar_aging_summary", "ap_aging_summary", "top_customers_overdue_ar", "top_suppliers_overdue_ap",
)

RESULT_NAMES = REPORT_NAMES + ("working_capital_kpis", "forecast_results", "data_quality_report")

# Dashboard sheet names and the result each publishes.
DASHBOARD_SHEETS = (
    ("Executive_Summary", "executive_summary"),
    ("Sales_Monthly", "monthly_sales_summary"),
    ("Product_Line_Performance", "product_line_performance"),
    ("Forecast_Results", "forecast_results"),
    ("Inventory_Summary", "monthly_inventory_summary"),
    ("AR_Aging", "ar_aging_summary"),
    ("AP_Aging", "ap_aging_summary"),
    ("Working_Capital_KPIs", "working_capital_kpis"),
    ("Data_Quality_Checks", "data_quality_report"),
)

# The fifteen views exposed to SQL users, each the result of the same name.
SQL_VIEW_SOURCES = (
    ("fact_sales_sql", "fact_sales"),
    ("monthly_sales_summary_sql", "monthly_sales_summary"),
    ("monthly_product_sales_sql", "monthly_product_sales"),
    ("product_line_performance_sql", "product_line_performance"),
    ("customer_performance_sql", "customer_performance"),
    ("purchase_supplier_product_sql", "purchase_supplier_product"),
    ("purchase_price_trend_sql", "purchase_price_trend"),
    ("late_delivery_categories_sql", "late_delivery_categories"),
    ("monthly_inventory_summary_sql", "monthly_inventory_summary"),
    ("inventory_value_by_product_line_sql", "inventory_value_by_product_line"),
    ("ar_aging_summary_sql", "ar_aging_summary"),
    ("ap_aging_summary_sql", "ap_aging_summary"),
    ("top_customers_overdue_ar_sql", "top_customers_overdue_ar"),
    ("top_suppliers_overdue_ap_sql", "top_suppliers_overdue_ap"),
    ("working_capital_kpis_sql", "working_capital_kpis"),
)


def default_output_root(spark: SparkSession, job: str, source_dir: str) -> str:
    """A stable output folder under the shared checkpoint folder, one per job and source."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/ledgerlens-output/{job}/{tag}"


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write one table, replacing whatever an earlier run left at the path."""
    if fmt == "csv":
        write_csv(df, path)
    else:
        df.write.mode("overwrite").format(fmt).save(path)


# Independent writes are submitted together so small tables do not wait on each other;
# Spark runs jobs from several threads side by side.
WRITE_THREADS = 4


def write_tables(frames: dict[str, DataFrame], folder: str, fmt: str = "parquet") -> None:
    """Write each frame to ``folder/<name>``, several at a time; any failure is raised."""
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        futures = [pool.submit(write_table, df, f"{folder}/{name}", fmt) for name, df in frames.items()]
        for f in futures:
            f.result()


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Read one written table; CSV needs the schema that it was written with."""
    return read_csv(spark, path, schema) if fmt == "csv" else spark.read.format(fmt).load(path)


def _counts(rows: list[tuple], names: tuple[str, ...], frames: list[DataFrame], count_name: str = "row_count") -> DataFrame:
    """Label each frame's row count with the given values, as one union of global counts."""
    parts = [
        df.groupBy().count().select(*[F.lit(v).cast("string").alias(n) for v, n in zip(row, names)],
                                    F.col("count").cast("long").alias(count_name))
        for row, df in zip(rows, frames)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_cleaned_layer(spark: SparkSession, raw: dict[str, DataFrame], output_root: str,
                        fmt: str = "parquet") -> dict[str, DataFrame]:
    """Clean every export, write it to ``processed/`` and return the tables read back."""
    cleaned = clean.clean_exports(raw)
    write_tables(cleaned, f"{output_root}/{PROCESSED}", fmt)
    return {name: read_table(spark, f"{output_root}/{PROCESSED}/{name}", fmt, df.schema) for name, df in cleaned.items()}


def shared_facts(spark: SparkSession, raw: dict[str, DataFrame], names: tuple[str, ...]) -> dict[str, DataFrame]:
    """Clean the named tables once and share them as Parquet, in a folder of this run's own."""
    folder = f"{checkpoint_root(spark)}/ledgerlens-facts/{uuid.uuid4().hex}"
    cleaned = clean.clean_exports(raw)
    write_tables({n: cleaned[n] for n in names}, folder)
    return {n: read_table(spark, f"{folder}/{n}") for n in names}


def build_reports(facts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The twelve named reports over cleaned tables, as lazy DataFrames."""
    s, p, i = facts["fact_sales"], facts["fact_purchases"], facts["fact_inventory"]
    ar, ap = facts["fact_ar"], facts["fact_ap"]
    return {
        "monthly_product_sales": sales.monthly_product_sales(s),
        "monthly_sales_summary": sales.monthly_sales_summary(s),
        "product_line_performance": sales.product_line_performance(s),
        "customer_performance": sales.customer_performance(s),
        "purchase_supplier_product": purchases.purchase_supplier_product(p),
        "purchase_price_trend": purchases.purchase_price_trend(p),
        "late_delivery_categories": purchases.late_delivery_categories(p),
        "monthly_inventory_summary": inventory.monthly_inventory_summary(i),
        "ar_aging_summary": aging.aging_summary(ar, "AR"),
        "ap_aging_summary": aging.aging_summary(ap, "AP"),
        "top_customers_overdue_ar": aging.top_overdue(ar, "customer"),
        "top_suppliers_overdue_ap": aging.top_overdue(ap, "supplier"),
    }


def build_results(facts: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """The twelve reports plus the KPIs, the forecast and the data-quality report.

    The small monthly report that feeds every stage of the forecast is written once under ``root``.
    """
    results = build_reports(facts)
    results["working_capital_kpis"] = kpis.working_capital_kpis(
        facts["fact_sales"], facts["fact_inventory"], facts["fact_ar"], facts["fact_ap"])
    monthly = f"{root}/work/monthly_product_sales"
    write_table(results["monthly_product_sales"], monthly)
    spark = results["monthly_product_sales"].sparkSession
    results["forecast_results"] = forecast.build_forecast(read_table(spark, monthly))["results"]
    results["data_quality_report"] = quality.data_quality_report({n: facts[n] for n in CLEANED_NAMES if n in facts})
    return results


def clean_all(spark: SparkSession, source_dir: str, output_root: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Clean all six exports, write them under ``processed/`` and report each table's size."""
    root = output_root or default_output_root(spark, "clean_all", source_dir)
    written = write_cleaned_layer(spark, read_all_exports(spark, source_dir), root, fmt)
    return _counts([(n,) for n in written], ("table_name",), list(written.values()), "record_count")


def reporting_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the twelve reports from facts cleaned once, and list each with its size."""
    raw = read_all_exports(spark, source_dir)
    facts = shared_facts(spark, raw, ("fact_sales", "fact_purchases", "fact_inventory", "fact_ar", "fact_ap"))
    reports = build_reports(facts)
    parts = [
        df.groupBy().count().select(F.lit(name).alias("report_name"), F.col("count").cast("long").alias("row_count"),
                                    F.lit(len(df.columns)).cast("int").alias("column_count"))
        for name, df in reports.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _export(spark: SparkSession, raw: dict[str, DataFrame], root: str, fmt: str) -> tuple[dict, dict]:
    facts = write_cleaned_layer(spark, raw, root)
    return facts, write_results(facts, root, fmt)


def write_results(facts: dict[str, DataFrame], root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Build the fifteen results, write them to ``tables/`` and return them read back."""
    results = build_results(facts, root)
    write_tables({name: results[name] for name in RESULT_NAMES}, f"{root}/{TABLES}", fmt)
    spark = results[RESULT_NAMES[0]].sparkSession
    return {name: read_table(spark, f"{root}/{TABLES}/{name}", fmt, results[name].schema) for name in RESULT_NAMES}


def export_layers(spark: SparkSession, source_dir: str, output_root: str | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """Write the six cleaned tables and the fifteen results under one root; list what was written."""
    root = output_root or default_output_root(spark, "export_layers", source_dir)
    return _layers(*_export(spark, read_all_exports(spark, source_dir), root, fmt))


def _layers(facts: dict[str, DataFrame], written: dict[str, DataFrame]) -> DataFrame:
    rows = [(PROCESSED, n) for n in facts] + [(TABLES, n) for n in written]
    frames = list(facts.values()) + list(written.values())
    return _counts(rows, ("layer", "table_name"), frames)


def _column_counts(table: DataFrame, layer: str, name: str) -> DataFrame:
    """One row per column of a table: its place, its type, and how many rows and values the table holds."""
    types = F.array(*(F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("column_type"))
                      for i, f in enumerate(table.schema)))
    counts = table.agg(F.count("*").alias("row_count"), F.array(*(F.count(f"`{c}`") for c in table.columns)).alias("values"))
    return counts.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count", F.explode(F.arrays_zip(types.alias("column"), F.col("values"))).alias("x")).select(
        "layer", "table_name", "x.column.*", "row_count", F.col("x.values").alias("non_null_count"))


def export_layers_csv(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Write the six cleaned tables and the fifteen results as CSV; list every column with the type to read it back with.

    The tables are cleaned and built once, as Parquet in a folder of this run's own.  All counts are taken from the CSV files as read back.
    """
    root = output_root or default_output_root(spark, "export_layers_csv", source_dir)
    facts, results = _export(spark, read_all_exports(spark, source_dir), f"{checkpoint_root(spark)}/ledgerlens-facts/{uuid.uuid4().hex}", "parquet")
    counts = []
    for layer, tables in ((PROCESSED, facts), (TABLES, results)):
        write_tables({f"{name}.csv": df for name, df in tables.items()}, f"{root}/{layer}", "csv")
        counts += [_column_counts(read_csv(spark, f"{root}/{layer}/{name}.csv", df.schema), layer, name) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts).select("layer", "table_name", "position", "column_name", "column_type", "row_count", "non_null_count")


def staging_tables(spark: SparkSession, source_dir: str, database: str | None = None, location: str | None = None) -> DataFrame:
    """Load the six exports into the catalog's staging tables, and clean each from there.

    ``database`` is the current one unless given; the files go to ``location``, by default a folder of this job and source.
    """
    location = location or default_output_root(spark, "staging_tables", source_dir)
    raw = read_all_exports(spark, source_dir)
    parts = []
    for _, dataset, cleaner in clean.CLEANED_TABLES:
        table = f"{database}.{STAGING_TABLES[dataset]}" if database else STAGING_TABLES[dataset]
        write_staging_table(staged(raw[dataset], clean.date_columns(dataset)), table, location)
        rows = spark.read.table(table).agg(F.count("*").alias("row_count"))
        cleaned = cleaner(read_staging_table(spark, table, dataset)).agg(F.count("*").alias("cleaned_count"))
        parts.append(rows.crossJoin(cleaned).select(F.lit(STAGING_TABLES[dataset]).alias("staging_table"), F.lit(EXPORTS[dataset].table).alias("source_table"), "row_count", "cleaned_count"))
    return reduce(DataFrame.unionByName, parts)


def exports_of_workbooks(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The six exports of the archived Excel workbooks, decoded once to a folder of this run's own.

    A sheet without a needed header, or a dataset without any workbook, fails here.
    """
    rows = scan_export_books(spark.read.parquet(f"{source_dir.rstrip('/')}/export_books.parquet"))
    decoded = f"{checkpoint_root(spark)}/ledgerlens-books/{uuid.uuid4().hex}"
    write_table(rows, decoded)
    rows = read_table(spark, decoded)
    missing = set(EXPORTS) - {r[0] for r in rows.select("dataset").distinct().collect()}
    if missing:
        raise MissingExportError(f"no workbook holds {sorted(missing)}")
    return {dataset: export_of_books(rows, dataset) for dataset in EXPORTS}


def reports_from_workbooks(spark: SparkSession, source_dir: str, output_root: str | None = None, fmt: str = "parquet") -> DataFrame:
    """``export_layers`` for exports that arrive as Excel workbooks; nothing under the root changes before all of them are read."""
    root = output_root or default_output_root(spark, "reports_from_workbooks", source_dir)
    return _layers(*_export(spark, exports_of_workbooks(spark, source_dir), root, fmt))


def incremental_export_load(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Take the exports of ``source_dir`` into a cleaned layer that holds its archived workbooks, and refresh the results from there.

    Returns how many rows the newer exports added to and removed from each cleaned table.  With a given root, a call after a stopped
    one goes on from the last finished load; by default each call starts a layer of its own.
    """
    root = output_root or f"{default_output_root(spark, 'incremental_export_load', source_dir)}/{uuid.uuid4().hex}"
    layer = CleanedLayer(spark, root)
    newer = read_all_exports(spark, source_dir)
    if layer.changes().isEmpty():
        layer.take_in(exports_of_workbooks(spark, source_dir), "archive")
    changes = layer.take_in(newer, "exports")
    write_results({name: layer.table(name) for name in CLEANED_NAMES}, root)
    return changes.orderBy("table_name")


def publish_dashboard(spark: SparkSession, results: dict[str, DataFrame], root: str, fmt: str = "parquet") -> DataFrame:
    """Write the nine dashboard datasets, one folder per sheet name, and list them."""
    sources = dict(results)
    sources["executive_summary"] = kpis.executive_summary(results["working_capital_kpis"])
    write_tables({sheet: sources[source] for sheet, source in DASHBOARD_SHEETS}, f"{root}/{DASHBOARD}", fmt)
    frames = [read_table(spark, f"{root}/{DASHBOARD}/{sheet}", fmt, sources[source].schema) for sheet, source in DASHBOARD_SHEETS]
    return _counts(list(DASHBOARD_SHEETS), ("sheet_name", "source_query"), frames)


def dashboard_bundle(spark: SparkSession, source_dir: str, output_root: str | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Publish the nine dashboard datasets under their sheet names."""
    root = output_root or default_output_root(spark, "dashboard_bundle", source_dir)
    facts = write_cleaned_layer(spark, read_all_exports(spark, source_dir), root)
    results = build_results(facts, root)
    # Two sheets show the KPIs; they are computed once.
    written = f"{root}/work/working_capital_kpis"
    write_table(results["working_capital_kpis"], written)
    results["working_capital_kpis"] = read_table(spark, written)
    return publish_dashboard(spark, results, root, fmt)


def register_views(spark: SparkSession, facts: dict[str, DataFrame]) -> list[str]:
    """Register the cleaned sales fact, the reports and the KPIs as ``*_sql`` temp views."""
    results = build_reports(facts)
    results["fact_sales"] = facts["fact_sales"]
    results["inventory_value_by_product_line"] = inventory.inventory_value_by_product_line(facts["fact_inventory"])
    results["working_capital_kpis"] = kpis.working_capital_kpis(
        facts["fact_sales"], facts["fact_inventory"], facts["fact_ar"], facts["fact_ap"])
    for view, source in SQL_VIEW_SOURCES:
        results[source].createOrReplaceTempView(view)
    return [v for v, _ in SQL_VIEW_SOURCES]


def sql_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the fifteen views and report each view's row count, counted through SQL."""
    raw = read_all_exports(spark, source_dir)
    facts = shared_facts(spark, raw, ("fact_sales", "fact_purchases", "fact_inventory", "fact_ar", "fact_ap"))
    views = register_views(spark, facts)
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{v}' AS view_name, count(*) AS row_count FROM {v}" for v in views))


#: Folder that lists what each export held when the run read it.
INVENTORY = "inventory"

RUN_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("table_count", T.IntegerType()),
])


def run_all_reports(spark: SparkSession, source_dir: str, output_root: str | None = None,
                    fmt: str = "parquet") -> DataFrame:
    """The whole batch job; returns where each kind of output went.

    Inputs and required columns are checked before any work (reading fails
    fast); facts are cleaned once; validation is a report like the others and
    never blocks export; any failure raises and no result is returned.
    """
    root = output_root or default_output_root(spark, "run_all_reports", source_dir)
    raw = read_all_exports(spark, source_dir)
    write_table(export_inventory(raw), f"{root}/{INVENTORY}", fmt)
    facts, written = _export(spark, raw, root, fmt)
    publish_dashboard(spark, written, root, fmt).collect()
    rows = [
        (PROCESSED, f"{root}/{PROCESSED}", len(facts)),
        (TABLES, f"{root}/{TABLES}", len(written)),
        (DASHBOARD, f"{root}/{DASHBOARD}", len(DASHBOARD_SHEETS)),
    ]
    return spark.createDataFrame(rows, RUN_SCHEMA)
