"""The lines behind the data-quality report's issues."""

from collections import Counter
from decimal import Decimal

from ledgerlens.operators import quality
from ledgerlens.plans import jobs


def test_every_counted_issue_has_its_lines(spark, odd_dir):
    counted = {(r.table_name, r.check_name): r.issue_count for r in jobs.data_quality_report(spark, odd_dir).collect() if r.issue_count}
    lines = jobs.quality_issue_lines(spark, odd_dir).collect()
    assert Counter((r.table_name, r.check_name) for r in lines) == counted
    assert all(r.found_value < 0 for r in lines if r.check_name.startswith("negative_values"))
    assert all((r.expected_value is not None) == r.check_name.endswith("_reconciliation") for r in lines)


def test_lines_carry_what_they_are_looked_up_by(spark):
    rows = [("A", "x", "i1", Decimal(100000), Decimal(0), Decimal(-5)), (None, "y", None, None, None, None), (None, "y", None, None, None, None)]
    table = spark.createDataFrame(rows, "company string, card_name string, inv_number string, doc_total decimal(18,4), paid_to_date decimal(18,4), outstanding decimal(18,4)")
    got = quality.issue_lines(table, "fact_ar", quality.AGING_CHECKS.__class__(keys=("company", "inv_number"), negatives=("outstanding",), aging_reconciliation=True)).collect()
    faults = [tuple(r) for r in got if not r.check_name.startswith("missing_values")]
    line = ("A", "x", "i1", None, None, None, Decimal(-5))
    assert sorted(faults, key=repr) == sorted([
        ("fact_ar", "negative_values:outstanding", *line, None), ("fact_ar", "outstanding_reconciliation", *line, Decimal(100000)),
        *2 * [("fact_ar", "duplicate_key_check", None, "y", None, None, None, None, None, None)]], key=repr)
    assert Counter(r.check_name for r in got)["missing_values:company"] == 2
