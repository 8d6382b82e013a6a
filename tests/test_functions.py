import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.aging import aging_bucket, bucket_order, normalize_aging_label
from ledgerlens.functions.arith import safe_divide, tolerance_mismatch
from ledgerlens.functions.headers import HeaderCollisionError, column_name, header_mapping
from ledgerlens.functions.parsing import ISO_DATE_PATTERN, datetime_from_clean, parse_datetime, parse_number
from ledgerlens.functions.text import clean_text, sheet_null


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_headers_snake_case_and_renames():
    assert column_name("PONumber") == "po_number"
    assert column_name("MAPCost") == "map_cost"
    assert column_name("PriceUSD") == "price_usd"
    assert column_name("PaymentDate.1") == "payment_date_1"
    assert column_name("PaymentDate_1") == "payment_date_1"
    assert column_name("Oustanding") == "outstanding"
    assert column_name("ItmsGrpNam") == "itms_grp_nam"
    assert column_name("OnHandQty") == "on_hand_qty"
    assert column_name("AvgCost") == "avg_cost"
    assert column_name("source_row") == "source_row"


def test_header_collision_fails():
    with pytest.raises(HeaderCollisionError):
        header_mapping(["PriceUSD", "Price USD"])


def test_parse_number(spark):
    values = ["1,234.50", "1 000", "1e3", "(5)", "5-", "1d", "nan", "None", "-", "#VALUE!", "1.234,56",
              "  12.5\t", "1.377e+03", "100000000000000", "99999999999999.99", "0.00005", None]
    got = [r[0] for r in one_col(spark, values).select(parse_number("v")).collect()]
    assert got == [Decimal("1234.5"), Decimal("1000"), Decimal("1000"), None, None, None, None, None, None, None,
                   Decimal("1.2346"), Decimal("12.5"), Decimal("1377"), None, Decimal("99999999999999.99"),
                   Decimal("0.0001"), None]


def test_parse_datetime(spark):
    values = ["1", "45000.5", "80000", "01/02/2024", "20240131", "2024-03-15 00:00:00", " 2024-03-15 ",
              "0", "80001", "2024-02-30", "", "15.03.2024", "TBD", "99999", "2024/03", "NaT", "N/A", None]
    got = [r[0] for r in one_col(spark, values).select(parse_datetime("v")).collect()]
    assert got[:7] == [dt.datetime(1899, 12, 31), dt.datetime(2023, 3, 15, 12), dt.datetime(2119, 1, 11),
                       dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 31), dt.datetime(2024, 3, 15),
                       dt.datetime(2024, 3, 15)]
    assert got[7:] == [None] * 11


def test_clean_text_and_null_tokens(spark):
    values = ["\ta ", "None", "none", "nan", " 　x y　", "", "NULL"]
    got = [r[0] for r in one_col(spark, values).select(clean_text("v")).collect()]
    assert got == ["a", None, "none", None, "x y", None, "NULL"]
    tokens = [r[0] for r in one_col(spark, ["NULL", " NULL", "n/a", "#N/A", "<NA>", "x"]).select(sheet_null("v")).collect()]
    assert tokens == [None, " NULL", None, None, None, "x"]


def test_aging_labels(spark):
    labels = ["Not Due", "1-30 Days", "1 to 30", "0-30", ">90", "91 plus", "Over 90", "Disputed", None, "CURRENT"]
    got = [r[0] for r in one_col(spark, labels).select(normalize_aging_label("v")).collect()]
    assert got == ["Current", "1-30", "1-30", "1-30", "90+", "90+", "90+", "Disputed", "Unknown", "Current"]
    orders = [r[0] for r in one_col(spark, ["Current", "1-30", "31-60", "61-90", "90+", "Disputed"])
              .select(bucket_order("v")).collect()]
    assert orders == [0, 1, 2, 3, 4, 5]


def test_aging_bucket_edges(spark):
    days = [Decimal(x) for x in ("0", "0.5", "30", "30.5", "60", "90", "91", "-5")]
    df = spark.createDataFrame([(d, None) for d in days], "d decimal(18,4), label string")
    got = [r[0] for r in df.select(aging_bucket("d", "label")).collect()]
    assert got == ["Current", "1-30", "1-30", "31-60", "31-60", "61-90", "90+", "Current"]
    df = spark.createDataFrame([(None, "Not Due"), (None, "1-30 Days"), (None, "Disputed"), (None, None)],
                               "d decimal(18,4), label string")
    got = [r[0] for r in df.select(aging_bucket("d", "label")).collect()]
    assert got == ["Current", "1-30", "Disputed", "Unknown"]


def test_tolerance_is_exact(spark):
    df = spark.createDataFrame(
        [(Decimal("102"), Decimal("100")), (Decimal("102.01"), Decimal("100")), (None, Decimal("100")),
         (Decimal("0.5"), Decimal("0")), (Decimal("2"), Decimal("0"))],
        "a decimal(18,4), e decimal(18,4)")
    got = [r[0] for r in df.select(tolerance_mismatch("a", "e", 0.02, 1.0)).collect()]
    assert got == [False, True, False, False, True]


def test_safe_divide(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (3.0, 2.0), (None, 2.0)], "n double, d double")
    assert [r[0] for r in df.select(safe_divide("n", "d")).collect()] == [None, None, 1.5, None]


def test_month_and_hierarchy(spark):
    from ledgerlens.functions.hierarchy import month_start, product_family, product_line

    df = spark.createDataFrame([(None, "G", None, dt.date(2024, 3, 15)), (None, None, None, None)],
                               "cat string, grp string, parent string, d date")
    fam = product_family("cat", "grp")
    rows = df.select(fam.alias("f"), product_line("parent", fam).alias("l"), month_start(F.col("d")).alias("m")).collect()
    assert [tuple(r) for r in rows] == [("G", "G", dt.date(2024, 3, 1)), ("Unknown", "Unknown", None)]


def test_csv_export_reads_as_text_with_tokens(spark, scratch):
    import os

    from ledgerlens.sources.exports import MissingColumnError, MissingExportError, read_export

    # Made-up export rows for the test.
    header = ",".join(["Company", "InvDate", "CustName", "ItemGroup", "ItemCategory", "ParentCode", "ParentName",
                       "ItemCode", "ItemName", "Quantity", "PriceUSD", "TotalUSD", "PriceIDR", "TotalIDR",
                       "MovingAvgCost", "Extra"])
    os.makedirs(os.path.join(scratch, "sales_hist.csv"))
    with open(os.path.join(scratch, "sales_hist.csv", "part.csv"), "w") as f:
        f.write(header + "\n")
        f.write('PT A,45366, x ,,,,,I1,,"1,234.5",1,2,3,4,5,e\n')
        f.write("N/A,NULL,nan,,,,,,,,,,,,,\n")
    df = read_export(spark, scratch, "sales", fmt="csv")
    rows = sorted(df.collect(), key=lambda r: r["Company"] is None)
    assert "Extra" in df.columns and all(t == "string" for _, t in df.dtypes)
    assert rows[0]["CustName"] == " x " and rows[0]["Quantity"] == "1,234.5"
    assert rows[1]["Company"] is None and rows[1]["InvDate"] is None and rows[1]["CustName"] is None
    with pytest.raises(MissingExportError):
        read_export(spark, scratch, "ap", fmt="csv")
    os.makedirs(os.path.join(scratch, "purch_orders.csv"))
    with open(os.path.join(scratch, "purch_orders.csv", "part.csv"), "w") as f:
        f.write("Company,PONumber\nC,1\n")
    with pytest.raises(MissingColumnError):
        read_export(spark, scratch, "purchases", fmt="csv")


def test_only_numbers_are_cast_to_serials(spark):
    """A failed cast is slow, and most cells hold ISO dates."""
    values = ["2024-03-15", "00045366", "20240315", "3/5/2024", "2024-03-15T06:00", "45366.5", "12d", None]
    df = one_col(spark, values).select(datetime_from_clean("v").alias("d"))
    day = dt.datetime(2024, 3, 15)
    assert [r.d for r in df.collect()] == [day, day, day, dt.datetime(2024, 3, 5), day.replace(hour=6), day.replace(hour=12), None, None]
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index(ISO_DATE_PATTERN) < plan.index("decimal(22,10)")
