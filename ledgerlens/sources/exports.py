"""Reading the six ERP exports as raw, all-text DataFrames.

Every export is read as text: a cell is kept byte for byte unless it is exactly
a spreadsheet null token.  Required columns are checked before any job runs;
extra columns pass through.  Exports may be Parquet (the default) or CSV with a
header row, one file or folder per table under a source folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ledgerlens.functions.headers import column_name
from ledgerlens.functions.text import sheet_null
from ledgerlens.sources.workbook import read_books

ITEM_HEADERS = ("ItemGroup", "ItemCategory", "ParentCode", "ParentName", "ItemCode", "ItemName")
AGING_HEADERS = (
    "Company", "CardName", "InvNumber", "InvDate", "InvDueDate", "PaymentDate_1", "PaymentDate_2",
    "PymntGroup", "ExtraDays", "DaysOverdue", "AgingBucket", "DocTotal", "PaidToDate", "Oustanding",
)

# Columns a loader adds to record where a row came from; they are typed, not text.
POSITION_COLUMNS = ("source_row", "source_file")


@dataclass(frozen=True)
class ExportSpec:
    dataset: str
    table: str
    required: tuple[str, ...]


EXPORTS: dict[str, ExportSpec] = {
    "sales": ExportSpec(
        "sales", "sales_hist",
        ("Company", "InvDate", "CustName", *ITEM_HEADERS, "Quantity", "PriceUSD", "TotalUSD",
         "PriceIDR", "TotalIDR", "MovingAvgCost"),
    ),
    "purchases": ExportSpec(
        "purchases", "purch_orders",
        ("Company", "PONumber", "DocDate", "ExpectedDelivDate", "ActualDelivDate", "CardName",
         "ItmsGrpNam", "ItemCategory", "ParentCode", "ParentName", "ItemCode", "ItemName", "Quantity",
         "DocCurrency", "DocPrice", "DocRate", "ExcRate", "PriceUSD"),
    ),
    "inventory": ExportSpec(
        "inventory", "inventory_snap",
        ("Company", "MovementDate", *ITEM_HEADERS, "Warehouse", "OnHandQty", "MAPCost", "TransValue"),
    ),
    "products": ExportSpec(
        "products", "master_product",
        ("source_row", "Company", *ITEM_HEADERS, "InvntryUom", "AvgCost"),
    ),
    "ar": ExportSpec("ar", "ar_aging_det", AGING_HEADERS),
    "ap": ExportSpec("ap", "ap_aging_det", AGING_HEADERS),
}


class MissingExportError(FileNotFoundError):
    """An export table is absent from the source folder."""


class MissingColumnError(ValueError):
    """An export lacks a column that its cleaning needs."""


def export_path(source_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{table}.{fmt}"


def declared_schema(spec: ExportSpec, found: T.StructType) -> T.StructType:
    """All columns of an export as text, extra ones included; position columns, and those that the file itself types, keep their type."""
    typed = {f.name: f.dataType for f in found if not isinstance(f.dataType, T.StringType)}
    return T.StructType([T.StructField(f.name, typed.get(f.name, T.StringType())) for f in found])


def _read_table(spark: SparkSession, path: str, fmt: str, spec: ExportSpec) -> DataFrame:
    # Only the header is read here; nothing in it is inferred from values.
    reader = spark.read.format(fmt).options(**({"header": True, "escape": '"', "multiLine": True} if fmt == "csv" else {}))
    found = reader.load(path).schema
    check_required(found.names, spec)
    return reader.schema(declared_schema(spec, found)).load(path)


def read_export(spark: SparkSession, source_dir: str, dataset: str, fmt: str = "parquet") -> DataFrame:
    """Read one export with raw headers, all cells as text, spreadsheet null tokens as null.

    Raises ``MissingExportError`` if the table is absent and ``MissingColumnError``
    if a required column is missing.
    """
    spec = EXPORTS[dataset]
    path = export_path(source_dir, spec.table, fmt)
    try:
        df = _read_table(spark, path, fmt, spec)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingExportError(f"export {spec.table!r} not found at {path}") from exc
    return as_text(df)


#: The sheet of each export in a workbook.
SHEETS = {"sales": "Sales", "purchases": "PurchOrder", "inventory": "Inventory", "products": "MasterProduct", "ar": "Recv-AgingDet", "ap": "Payb-AgingDet"}


def required_columns(dataset: str) -> frozenset[str]:
    return frozenset(column_name(h) for h in EXPORTS[dataset].required if h not in POSITION_COLUMNS)


def scan_export_books(books: DataFrame) -> DataFrame:
    """Every row of the six exports in a table of workbooks."""
    return read_books(books, {sheet: (dataset, required_columns(dataset)) for dataset, sheet in SHEETS.items()})


def export_of_books(rows: DataFrame, dataset: str) -> DataFrame:
    """One export from scanned workbook rows, as ``read_export`` gives it; rows are placed by book and then row."""
    position = {"source_row": F.col("book_id") * (1 << 20) + F.col("row_number"), "source_file": F.col("file_name")}
    headers = [*EXPORTS[dataset].required, *(["source_file"] if dataset == "products" else [])]
    return as_text(rows.where(F.col("dataset") == dataset)
                   .select(*(position.get(h, F.col("cells")[column_name(h)]).alias(h) for h in headers)))


def as_text(df: DataFrame) -> DataFrame:
    """Every cell as text with spreadsheet null tokens as null; position columns keep their types."""
    types = dict(zip(POSITION_COLUMNS, (T.LongType(), T.StringType())))
    cols = [
        F.col(f"`{f.name}`").cast(types[f.name]).alias(f.name) if f.name in types
        else sheet_null(F.col(f"`{f.name}`").cast(T.StringType())).alias(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def check_required(columns: list[str], spec: ExportSpec) -> None:
    missing = [c for c in spec.required if c not in columns]
    if missing:
        raise MissingColumnError(f"export {spec.table!r} lacks required columns {missing}")


def read_all_exports(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read and check all six exports; any missing table or column fails before work starts."""
    return {name: read_export(spark, source_dir, name, fmt) for name in EXPORTS}


def export_inventory(raw: dict[str, DataFrame]) -> DataFrame:
    """One row per dataset: source table, raw row count (copies included), column count."""
    parts = []
    for name, spec in EXPORTS.items():
        df = raw[name]
        parts.append(
            df.groupBy().count().select(
                F.lit(name).alias("dataset"),
                F.lit(spec.table).alias("source_table"),
                F.col("count").cast("long").alias("row_count"),
                F.lit(len(df.columns)).cast("int").alias("column_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_exports(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Read the six exports and report what each holds."""
    return export_inventory(read_all_exports(spark, source_dir, fmt))
