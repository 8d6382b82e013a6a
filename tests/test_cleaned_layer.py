"""A cleaned layer that grows export by export holds what cleaning all exports at once gives."""

import pytest
from oracle import row_key
from pyspark.sql import functions as F

from ledgerlens.operators import clean
from ledgerlens.plans import batch, cleaned_layer
from ledgerlens.plans.cleaned_layer import TABLES, CleanedLayer
from ledgerlens.sources.exports import EXPORTS, read_all_exports


def rows_of(df):
    return sorted((row_key(r, 17) for r in df.drop("source_row").collect()), key=repr)


def together(first, second):
    """Both exports as one, the second one's rows last."""
    later = {d: df.withColumn("source_row", F.col("source_row") + (1 << 50)) if d == "products" else df for d, df in second.items()}
    return {d: first[d].select(*EXPORTS[d].required).unionByName(later[d].select(*EXPORTS[d].required)) for d in EXPORTS} | {d: second[d] for d in ("ar", "ap")}


def check(layer, expected, changes, before):
    for name, table in clean.clean_exports(expected).items():
        want = rows_of(table)
        assert rows_of(layer.table(name)) == want, name
        change = changes[name]
        assert change.rows_before == before[name] and change.rows_after == len(want) == before[name] + change.rows_added - change.rows_removed
        before[name] = len(want)


def test_loads_equal_cleaning_everything_at_once(spark, odd_dir, small_dir, scratch):
    odd, small = read_all_exports(spark, odd_dir), read_all_exports(spark, small_dir)
    layer, before = CleanedLayer(spark, scratch, buckets=3), dict.fromkeys(TABLES, 0)
    by_table = lambda rows: {r.table_name: r for r in rows.collect()}
    check(layer, odd, by_table(layer.take_in(odd, "january")), before)
    both = together(odd, small)
    february = by_table(layer.take_in(small, "february"))
    check(layer, both, february, before)
    again = by_table(CleanedLayer(spark, scratch).take_in(small, "february again"))
    check(layer, both, again, before)
    assert all(r.rows_added == r.rows_removed == 0 for r in again.values())
    # A finished load is not repeated, whatever it is given.
    assert by_table(layer.take_in(odd, "february")) == february and layer.changes().count() == 3 * len(TABLES)


def test_a_stopped_load_leaves_no_trace(spark, odd_dir, small_dir, scratch, monkeypatch):
    odd, small = read_all_exports(spark, odd_dir), read_all_exports(spark, small_dir)
    layer, before = CleanedLayer(spark, scratch, buckets=3), dict.fromkeys(TABLES, 0)
    layer.take_in(odd, "first")
    held = {t: rows_of(layer.table(t)) for t in TABLES}
    with monkeypatch.context() as m:
        m.setattr(cleaned_layer, "row_changes", lambda *a: 1 / 0)  # stops when most tables are written
        with pytest.raises(ZeroDivisionError):
            layer.take_in(small, "second")
    assert {t: rows_of(layer.table(t)) for t in TABLES} == held
    # The next load has other lines, and finds none of the stopped one's.
    before |= {t: len(rows) for t, rows in held.items()}
    changes = {r.table_name: r for r in layer.take_in(odd, "third").collect()}
    assert all(r.rows_added == r.rows_removed == 0 for r in changes.values())
    assert {t: rows_of(layer.table(t)) for t in TABLES} == held


def test_later_product_rows_win_unless_known(spark, small_dir, scratch):
    raw = read_all_exports(spark, small_dir)
    header = EXPORTS["products"].required
    product = lambda n, name: tuple({"source_row": n, "Company": "A", "ItemCode": "1", "ItemName": name}.get(h) for h in header)
    shape = ", ".join(f"`{h}` {'long' if h == 'source_row' else 'string'}" for h in header)
    table = lambda *rows: raw | {"products": spark.createDataFrame([product(*r) for r in rows], shape)}
    layer = CleanedLayer(spark, scratch, buckets=2)
    for number, (rows, name) in enumerate([([(1, "old"), (9, "new")], "new"), ([(2, "old")], "new"), ([(1, "newest"), (3, "new")], "newest")]):
        layer.take_in(table(*rows), str(number))
        assert [r.item_name for r in layer.table("dim_product").collect()] == [name]


def test_stored_lines_are_not_shuffled(spark, small_dir, scratch, monkeypatch):
    raw, plans, sql = read_all_exports(spark, small_dir), [], spark.sql
    layer = CleanedLayer(spark, scratch, buckets=4)
    layer._add_new("fact_sales", raw["sales"], 0, [], 4)

    def seen(statement, **frames):
        plans.extend(f._jdf.queryExecution().executedPlan().toString() for f in frames.values())
        return sql(statement, **frames)

    monkeypatch.setattr(spark, "sql", seen)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        layer._add_new("fact_sales", raw["sales"], 1, [0], 4)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    stored = plans[0][plans[0].rindex("\n   +- Sort") :]
    assert "Bucketed: true" in stored and "Exchange" not in stored and plans[0].count("Exchange hashpartitioning") == 1


def test_exports_join_the_archived_workbooks(spark, small_dir, scratch):
    got = {r.table_name: r for r in batch.incremental_export_load(spark, small_dir, scratch).collect()}
    expected = together(batch.exports_of_workbooks(spark, small_dir), read_all_exports(spark, small_dir))
    for name, table in clean.clean_exports(expected).items():
        assert got[name].rows_before > 0 and got[name].rows_after == table.count()
    assert spark.read.parquet(f"{scratch}/tables/monthly_sales_summary").agg(F.sum("invoice_line_count")).first()[0] == \
        CleanedLayer(spark, scratch).table("fact_sales").where("month is not null").count()
