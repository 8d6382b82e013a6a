"""Credit exposure and replacement margins against plain definitions over the cleaned tables."""

import datetime
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerlens.operators.replacement import replacement_margin
from ledgerlens.plans import jobs

ORDER = lambda *values: tuple((v is None, v) for v in values)


def test_customer_credit_exposure(spark, odd_dir):
    want = defaultdict(lambda: [0, 0, 0])
    for r in jobs.clean_sales(spark, odd_dir).collect():
        want[r.company, r.cust_name][0] += r.total_idr or 0
    for r in jobs.clean_receivables(spark, odd_dir).collect():
        want[r.company, r.card_name][1] += r.outstanding or 0
        want[r.company, r.card_name][2] += max(r.overdue_amount or 0, 0)
    days = jobs.sales_period(spark, odd_dir).first().period_days
    overdue = defaultdict(list)
    for (company, _), (_, _, late) in want.items():
        overdue[company].append(late)
    rows = jobs.customer_credit_exposure(spark, odd_dir).collect()
    assert {(r.company, r.customer): [r.revenue_idr, r.outstanding, r.overdue_amount] for r in rows} == want and len(rows) == len(want)
    for r in rows:
        total = sum(overdue[r.company])
        assert r.dso_days == (pytest.approx(float(r.outstanding / r.revenue_idr * days)) if r.revenue_idr else None)
        assert r.overdue_share == (pytest.approx(float(r.overdue_amount / total)) if total else None)
        assert r.cumulative_overdue_share == (pytest.approx(float(sum(x for x in overdue[r.company] if x >= r.overdue_amount) / total)) if total else None)
    assert rows == sorted(rows, key=lambda r: (ORDER(r.company), -r.overdue_amount, ORDER(r.customer)))


def test_replacement_margin(spark, odd_dir):
    prices = defaultdict(lambda: defaultdict(list))
    for r in jobs.clean_purchases(spark, odd_dir).collect():
        if None not in (r.company, r.item_code, r.doc_date, r.price_usd):
            prices[r.company, r.item_code][r.doc_date].append(float(r.price_usd))
    want = defaultdict(lambda: [0, 0, Decimal(0), 0.0])
    for r in jobs.clean_sales(spark, odd_dir).where("month is not null").collect():
        sums, known = want[r.company, r.month, r.product_family, r.product_line], prices.get((r.company, r.item_code), {})
        day = max((d for d in known if d <= r.inv_date), default=None)
        if day is None or r.quantity is None or r.total_usd is None:
            sums[1] += 1
        else:
            sums[0] += 1
            sums[2] += r.total_usd
            sums[3] += float(r.quantity) * sum(known[day]) / len(known[day])
    rows = jobs.replacement_margin(spark, odd_dir).collect()
    assert len(rows) == len(want) and any(r.priced_lines for r in rows)
    for r in rows:
        priced, unpriced, revenue, cost = want[tuple(r[:4])]
        assert (r.priced_lines, r.unpriced_lines, r.revenue_usd) == (priced, unpriced, revenue) and r.replacement_cost_usd == pytest.approx(cost)
        assert r.replacement_margin_pct == (pytest.approx((float(revenue) - cost) / float(revenue)) if revenue else None)


def test_later_purchases_never_change_a_price(spark):
    day = lambda n: datetime.date(2024, 3, n)
    sold = [("A", "1", day(n), day(1), "f", "l", Decimal(2), Decimal(50)) for n in (4, 5, 9)] + [(None, "1", day(9), day(1), "f", "l", Decimal(2), Decimal(50))]
    sales = spark.createDataFrame(sold, "company string, item_code string, inv_date date, month date, product_family string, product_line string, quantity decimal(18,4), total_usd decimal(18,4)")
    bought = [("A", "1", day(5), Decimal(10)), ("A", "1", day(5), Decimal(20)), ("A", "1", day(8), None), ("A", "1", day(10), Decimal(99)), (None, "1", day(1), Decimal(7)), ("B", "1", day(1), Decimal(7))]
    purchases = spark.createDataFrame(bought, "company string, item_code string, doc_date date, price_usd decimal(18,4)")
    got = [tuple(r)[4:] for r in replacement_margin(sales, purchases).collect()]
    assert got == [(2, 1, Decimal(100), 60.0, 0.4), (0, 1, Decimal(0), 0.0, None)]
