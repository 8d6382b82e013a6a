import os

import pyarrow.parquet as pq
import pytest

from ledgerlens.plans import jobs
from ledgerlens.sources.exports import EXPORTS, MissingExportError, read_export


def test_load_exports_counts_every_raw_row_and_column(spark, small_dir):
    got = {r.dataset: r for r in jobs.load_exports(spark, small_dir).collect()}
    assert set(got) == set(EXPORTS)
    for name, spec in EXPORTS.items():
        meta = pq.ParquetFile(os.path.join(small_dir, f"{spec.table}.parquet")).metadata
        assert got[name].source_table == spec.table
        assert got[name].row_count == meta.num_rows
        assert got[name].column_count == meta.num_columns


def test_header_report_is_unique_per_table(spark, small_dir):
    rows = jobs.standardize_headers(spark, small_dir).collect()
    by_table = {}
    for r in rows:
        by_table.setdefault(r.source_table, []).append(r)
    assert set(by_table) == {s.table for s in EXPORTS.values()}
    for table, rs in by_table.items():
        names = [r.column_name for r in rs]
        assert len(names) == len(set(names))
        assert [r.position for r in rs] == list(range(1, len(rs) + 1))
    ar = {r.raw_header: r.column_name for r in by_table["ar_aging_det"]}
    assert ar["Oustanding"] == "outstanding" and ar["PaymentDate_1"] == "payment_date_1"


def test_missing_export_fails_before_work(spark, scratch):
    with pytest.raises(MissingExportError):
        read_export(spark, scratch, "sales")
