"""Unreadable values, the forecast's backtest, stock projections and period roll-ups, on small rows made up for the tests."""

import datetime
from decimal import Decimal

import pytest

from ledgerlens.operators import forecast, quality, sales
from ledgerlens.plans import jobs
from ledgerlens.sources.exports import EXPORTS, as_text


def month(k):
    return datetime.date(2023 + k // 12, k % 12 + 1, 1)


def test_unreadable_values_are_listed_as_written(spark):
    spec = EXPORTS["sales"]
    lines = [("(5)", "2024-02-30"), ("　(5) ", "TBD"), ("1,234.50 ", "45366.5"), ("1e14", "0"), ("nan", " "), ("NaN ", "N/A"), (None, None), ("99999", "99999"), ("tbc", "tbd")]
    rows = [tuple({"Quantity": q, "InvDate": d, "CustName": "(5)"}.get(h) for h in spec.required) for q, d in lines]
    raw = as_text(spark.createDataFrame(rows, ", ".join(f"{h} string" for h in spec.required)))
    got = {(r.source_table, r.column_name, r.value_kind, r.raw_value): r.line_count for r in quality.unreadable_values(raw, "sales", spec.table).collect()}
    number, date = ("sales_hist", "quantity", "number"), ("sales_hist", "inv_date", "date")
    assert got == {(*number, "(5)"): 2, (*number, "1e14"): 1, (*number, "tbc"): 1, (*date, "2024-02-30"): 1, (*date, "TBD"): 1, (*date, "tbd"): 1, (*date, "0"): 1, (*date, "99999"): 1}


def test_unreadable_values_of_all_exports_are_ordered(spark, odd_dir):
    rows = jobs.unreadable_values(spark, odd_dir).collect()
    assert {r.source_table for r in rows} <= {s.table for s in EXPORTS.values()} and rows
    assert rows == sorted(rows, key=lambda r: (-r.line_count, r.source_table, r.column_name, r.raw_value.encode()))


@pytest.fixture(scope="module")
def monthly(spark):
    def table(last_quantity):
        # Line A sells every month, B in few months and not in the last known one, C only in the held-out months.
        rows = [("X", month(k), "f1", "A", 100 + k % 3) for k in range(12)] + [("X", month(k), "f2", "A", 10) for k in (3, 10)]
        rows += [(None, month(k), "f", "B", 5) for k in (6, 7)] + [("X", month(k), "f", "C", last_quantity) for k in (10, 11)] + [("X", month(11), "f", "A", last_quantity)]
        return spark.createDataFrame([(*r[:4], Decimal(r[4]), Decimal(r[4] * 10)) for r in rows],
                                     "company string, month date, product_family string, product_line string, quantity_sold decimal(38,4), revenue_idr decimal(38,4)")

    return table


def test_backtest_knows_nothing_of_the_held_out_months(monthly):
    first, second = ({(r.company, r.product_line, r.month): r for r in forecast.forecast_backtest(monthly(q)).collect()} for q in (7, 90_000))
    assert set(first) == set(second) == {(c, p, month(k)) for c, p in (("X", "A"), (None, "B")) for k in (9, 10, 11)}
    for key, row in first.items():
        assert row[:6] == second[key][:6] and row.absolute_error == pytest.approx(abs(row.forecast_quantity - float(row.actual_quantity)))
    a, b = first["X", "A", month(11)], first[None, "B", month(9)]
    assert (a.model_used, a.training_months, a.actual_quantity) == (forecast.ARIMA_MODEL, 9, 102 + 7) and second["X", "A", month(11)].in_band is False
    assert first["X", "A", month(10)].actual_quantity == 101 + 10
    # B sold 5 in each of two months and nothing in the third.
    assert (b.model_used, b.training_months, b.actual_quantity) == (forecast.TRAILING_MODEL, 3, 0) and b.forecast_quantity == pytest.approx(10 / 3)


def test_backtest_without_earlier_sales_is_empty(monthly):
    assert forecast.forecast_backtest(monthly(7).where("product_line = 'C'")).count() == 0
    assert forecast.forecast_backtest(monthly(7).limit(0)).count() == 0


def test_stock_projection_adds_up_without_repeating_rows(spark):
    results = spark.createDataFrame([(c, "A", month(k), 10.0 * (k + 1)) for c in ("X", None) for k in range(3)], "company string, product_line string, forecast_month date, forecast_quantity double")
    stock = spark.createDataFrame([("X", "A", month(0), 30), ("X", "A", month(0), 12), ("X", "A", month(0), None), ("X", "A", month(-1), 500), ("Y", "A", month(0), 1), (None, "A", month(-1), 9)],
                                  "company string, product_line string, month date, on_hand_qty int")
    orders = [("X", month(0), 5, False), ("X", month(0), 6, False), ("X", month(1), 100, True), ("X", month(2), 1, False), (None, month(1), 7, False), ("X", None, 50, False), ("X", month(4), 50, False)]
    orders = spark.createDataFrame([(c, "A", d and d.replace(day=17), q, done) for c, d, q, done in orders],
                                   "company string, product_line string, expected_deliv_date date, quantity int, has_actual_delivery_date boolean")
    got = [tuple(r) for r in forecast.stock_projection(results, stock, orders).collect()]
    assert got == [("X", "A", month(0), 10, 42, 11, 43), ("X", "A", month(1), 20, 42, 0, 23), ("X", "A", month(2), 30, 42, 1, -6),
                   (None, "A", month(0), 10, 0, 0, -10), (None, "A", month(1), 20, 0, 7, -23), (None, "A", month(2), 30, 0, 0, -53)]


def test_period_rollup_counts_each_customer_once(spark):
    lines = [("X", month(0), "c1", "A", 5), ("X", month(1), "c1", "A", 7), ("X", month(3), "c1", "B", 1), ("Y", month(1), "c1", "A", -2), (None, month(1), None, "A", 4), ("X", None, "c9", "A", 99), ("X", month(12), "C1", "A", 1)]
    fact = spark.createDataFrame([(*r, Decimal(r[4]), Decimal(r[4])) for r in lines],
                                 "company string, month date, cust_name string, product_line string, quantity int, total_idr decimal(18,4), gross_profit_idr decimal(38,8)")
    rows = sales.sales_period_rollup(fact).collect()
    got = {(r.scope, r.company, r.period_type, r.period_start): (int(r.quantity_sold), r.invoice_line_count, r.customer_count, r.product_line_count) for r in rows}
    assert len(got) == len(rows) == 10 + 8 + 6  # months, quarters, years
    assert got["company", "X", "quarter", month(0)] == (12, 2, 1, 1) and got["company", "X", "year", month(0)] == (13, 3, 1, 2)
    assert got["all", None, "month", month(1)] == (9, 3, 1, 1) and got["all", None, "year", month(0)] == (15, 5, 1, 2)
    assert got["company", None, "year", month(0)] == (4, 1, 0, 1) and got["all", None, "year", month(12)] == (1, 1, 1, 1)
