"""Compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

RAW_TABLES = ("sales_hist", "purch_orders", "inventory_snap", "master_product", "ar_aging_det", "ap_aging_det")


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return v.normalize()
    if hasattr(v, "date") and type(v).__name__ == "datetime":
        return v
    return v


def row_key(row, digits: int = 9):
    return tuple(_norm(v, digits) for v in row)


def compare(spark_df, sql: str, source_dir: str, digits: int = 9, ordered: bool = False) -> list[str]:
    """Differences between the Spark rows and the DuckDB rows; empty when they agree.

    Doubles are compared to ``digits`` significant digits, decimals exactly.
    With ``ordered`` the row order must agree as well.
    """
    cols, drows = duckdb_rows(sql, source_dir)
    problems = []
    if list(cols) != list(spark_df.columns):
        problems.append(f"columns differ: spark {spark_df.columns} duckdb {cols}")
        return problems
    srows = [tuple(r) for r in spark_df.collect()]
    if ordered:
        for i, (a, b) in enumerate(zip(srows, drows)):
            if row_key(a, digits) != row_key(b, digits):
                problems.append(f"row {i}: spark {a} duckdb {b}")
                break
    s = Counter(row_key(r, digits) for r in srows)
    d = Counter(row_key(r, digits) for r in drows)
    if s != d:
        only_s = list((s - d).elements())[:5]
        only_d = list((d - s).elements())[:5]
        problems.append(f"{len(srows)} spark rows vs {len(drows)} duckdb rows; "
                        f"only in spark {only_s}; only in duckdb {only_d}")
    return problems
