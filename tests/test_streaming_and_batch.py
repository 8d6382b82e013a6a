import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerlens.operators import clean, sales
from ledgerlens.plans import batch
from ledgerlens.sources.exports import as_text, read_export
from ledgerlens.streaming.sales_stream import ReplacedFileError, SalesSummaryStream, run_sales_stream, sales_stream_monthly_summary
from oracle import row_key


def rows_of(df):
    return sorted((row_key(r) for r in df.collect()), key=repr)


def split_sales(spark, source_dir, out_dir, parts):
    """Write the sales export as several files, later files holding earlier-dated copies and late lines."""
    raw = spark.read.parquet(f"{source_dir}/sales_hist.parquet")
    ordered = raw.collect()
    n = len(ordered)
    files = []
    for k in range(parts):
        part = [tuple(r) for r in ordered[k * n // parts:(k + 1) * n // parts]]
        # Copies of lines from the first part reappear in every later part.
        if k > 0:
            part += [tuple(r) for r in ordered[:20]]
        path = f"{out_dir}/sales_hist_{k:02d}.parquet"
        spark.createDataFrame(part, raw.schema).coalesce(1).write.mode("overwrite").parquet(path + ".tmp")
        files.append(path)
    return files


def test_stream_with_restart_equals_batch_summary(spark, small_dir, scratch):
    src = os.path.join(scratch, "incoming")
    staged = os.path.join(scratch, "staged")
    os.makedirs(src)
    files = split_sales(spark, small_dir, staged, 4)
    state = os.path.join(scratch, "state")
    # First run sees two files, then stops; the rest arrive and a second run resumes.
    for f in files[:2]:
        os.rename(f + ".tmp", os.path.join(src, os.path.basename(f)))
    run_sales_stream(spark, f"{src}/sales_hist_*.parquet", state).collect()
    for f in files[2:]:
        os.rename(f + ".tmp", os.path.join(src, os.path.basename(f)))
    streamed = run_sales_stream(spark, f"{src}/sales_hist_*.parquet", state)
    expected = sales.monthly_sales_summary(clean.clean_sales(read_export(spark, small_dir, "sales")))
    assert streamed.columns == expected.columns
    assert rows_of(streamed) == rows_of(expected)


def test_a_backlog_of_files_takes_one_batch(spark, small_dir, scratch, monkeypatch):
    batches = []
    process = SalesSummaryStream.process_batch
    monkeypatch.setattr(SalesSummaryStream, "process_batch", lambda self, batch, n: (batches.append(n), process(self, batch, n)))
    table = pq.read_table(f"{small_dir}/sales_hist.parquet")
    for k in range(3):
        pq.write_table(table.slice(k * 40, 60), f"{scratch}/sales_hist_{k}.parquet")
    got = rows_of(run_sales_stream(spark, f"{scratch}/sales_hist_*.parquet", f"{scratch}/state"))
    assert batches == [0]
    assert got == rows_of(sales.monthly_sales_summary(clean.clean_sales(as_text(spark.read.parquet(f"{scratch}/sales_hist_*.parquet")))))


def test_replayed_batch_changes_nothing(spark, small_dir, scratch):
    stream = SalesSummaryStream(spark, os.path.join(scratch, "state"))
    raw = spark.read.parquet(f"{small_dir}/sales_hist.parquet")
    first, second = raw.randomSplit([0.5, 0.5], seed=3)
    stream.process_batch(first, 0)
    stream.process_batch(second, 1)
    once = rows_of(stream.result())
    stream.process_batch(second, 1)
    assert rows_of(stream.result()) == once
    expected = sales.monthly_sales_summary(clean.clean_sales(read_export(spark, small_dir, "sales")))
    assert once == rows_of(expected)


def sales_summary(spark, source_dir):
    return rows_of(sales.monthly_sales_summary(clean.clean_sales(read_export(spark, source_dir, "sales"))))


def test_default_state_resumes_and_notices_replaced_files(spark, small_dir, scratch, monkeypatch):
    batches = []
    process = SalesSummaryStream.process_batch
    monkeypatch.setattr(SalesSummaryStream, "process_batch", lambda self, batch, n: (batches.append(batch.count()), process(self, batch, n)))
    table = pq.read_table(f"{small_dir}/sales_hist.parquet")
    half, n = table.num_rows // 2, table.num_rows
    pq.write_table(table.slice(0, half), f"{scratch}/sales_hist.parquet")
    assert rows_of(sales_stream_monthly_summary(spark, scratch)) == sales_summary(spark, scratch)
    assert rows_of(sales_stream_monthly_summary(spark, scratch)) == sales_summary(spark, scratch) and batches == [half]
    # Another file arrives: only that one is read.
    pq.write_table(table.slice(half - 50, 300), f"{scratch}/sales_hist_2.parquet")
    sales_stream_monthly_summary(spark, scratch)
    assert batches == [half, 300]
    # The first is replaced by the whole export: lines that only the old one had must go, so all is read anew.
    pq.write_table(table.slice(10), f"{scratch}/sales_hist.parquet")
    got = rows_of(sales_stream_monthly_summary(spark, scratch))
    assert batches[2:] == [300 + n - 10]
    pq.write_table(pa.concat_tables([table.slice(10), table.slice(half - 50, 300)]), f"{scratch}/whole.parquet")
    whole = sales.monthly_sales_summary(clean.clean_sales(as_text(spark.read.parquet(f"{scratch}/whole.parquet"))))
    assert got == rows_of(whole)
    os.rename(f"{scratch}/sales_hist_2.parquet", f"{scratch}/archived.parquet")
    sales_stream_monthly_summary(spark, scratch)  # a file that is only gone is fine
    pq.write_table(table, f"{scratch}/sales_hist.parquet")
    with pytest.raises(ReplacedFileError):
        sales_stream_monthly_summary(spark, scratch)


def test_interrupted_batch_is_repeated_whole(spark, small_dir, scratch, monkeypatch):
    stream = SalesSummaryStream(spark, os.path.join(scratch, "state"))
    raw = spark.read.parquet(f"{small_dir}/sales_hist.parquet")
    add = SalesSummaryStream._add

    def failing(self, rows, table, *args):
        if table == "keys":
            raise OSError("the disk is full")
        add(self, rows, table, *args)

    monkeypatch.setattr(SalesSummaryStream, "_add", failing)
    with pytest.raises(OSError):
        stream.process_batch(raw, 0)
    monkeypatch.setattr(SalesSummaryStream, "_add", add)
    stream.process_batch(raw, 0)
    stream.process_batch(raw.limit(100), 1)
    assert rows_of(stream.result()) == sales_summary(spark, small_dir)
    assert stream.stored("keys", "batch long").where("batch = 1").count() == 0


def test_run_all_reports_writes_and_reruns_identically(spark, small_dir, scratch):
    root = os.path.join(scratch, "out")
    out = {r.kind: r for r in batch.run_all_reports(spark, small_dir, root).collect()}
    assert {k: v.table_count for k, v in out.items()} == {"processed": 6, "tables": 15, "dashboard": 9}
    assert sorted(os.listdir(out["processed"].path)) == sorted(batch.CLEANED_NAMES)
    assert sorted(os.listdir(out["tables"].path)) == sorted(batch.RESULT_NAMES)
    assert sorted(os.listdir(out["dashboard"].path)) == sorted(s for s, _ in batch.DASHBOARD_SHEETS)
    written = spark.read.parquet(f"{out['tables'].path}/product_line_performance")
    expected = sales.product_line_performance(clean.clean_sales(read_export(spark, small_dir, "sales")))
    assert written.columns == expected.columns and rows_of(written) == rows_of(expected)
    before = rows_of(spark.read.parquet(f"{out['tables'].path}/data_quality_report"))
    batch.run_all_reports(spark, small_dir, root).collect()
    assert rows_of(spark.read.parquet(f"{out['tables'].path}/data_quality_report")) == before


def test_the_dashboard_computes_the_kpis_once(spark, small_dir, scratch, monkeypatch):
    results = {}
    monkeypatch.setattr(batch, "publish_dashboard", lambda spark, built, root, fmt: results.update(built))
    batch.dashboard_bundle(spark, small_dir, scratch)
    files = results["working_capital_kpis"].inputFiles()
    assert files and all("/work/working_capital_kpis/" in f for f in files)


def test_sql_views_match_their_queries(spark, small_dir):
    counts = {r.view_name: r.row_count for r in batch.sql_views(spark, small_dir).collect()}
    assert len(counts) == 15
    via_sql = spark.sql("SELECT * FROM product_line_performance_sql")
    expected = sales.product_line_performance(clean.clean_sales(read_export(spark, small_dir, "sales")))
    assert rows_of(via_sql) == rows_of(expected)
    assert counts["product_line_performance_sql"] == expected.count()
