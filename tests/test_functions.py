"""Column functions on small literal inputs, including the awkward spellings."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cleanmart.functions import columns
from cleanmart.functions import (
    date_spelling,
    parse_date,
    parse_date_lenient,
    safe_decimal,
    safe_double,
    safe_ratio,
    surrogate_key,
)


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_date_spellings(spark):
    values = ["05/03/2023", " 5/3/2023 ", "2023-03-06", "2023-3-6", "12-Feb-98", "01-Jan-68", "30/02/2023",
              "03/25/2023", "2023/07/14", "2023-03-05 09:00:00", "10.03.2023", "01/01/23", "n/a", None]
    want = [dt.date(2023, 3, 5), dt.date(2023, 3, 5), dt.date(2023, 3, 6), dt.date(2023, 3, 6),
            dt.date(1998, 2, 12), dt.date(2068, 1, 1), None, None, None, None, None, None, None, None]
    assert _one(spark, values, parse_date) == want
    assert _one(spark, ["05/03/2023", "2023-03-06", "12-Feb-98", "junk", None], date_spelling) == [
        "dmy", "iso", "dmon", "none", "none"]


def test_lenient_date_reading(spark):
    values = ["2023-03-05 09:00:00", "2022/07/14", "2023-03-05T09:00", "2023-03-05 junk", "2023/02/30",
              "2023-03-05 25:00", "2023-03/05", "30/02/2023", "05/03/2023", None]
    got = [v is not None for v in _one(spark, values, parse_date_lenient)]
    assert got == [True, True, True, False, False, False, False, False, True, False]


def test_safe_double_refuses_java_suffixes(spark):
    values = ["8", " 7.5 ", "1e1", "8d", "8f", "0x1p3", "7,5", "8h", "NaN", "seven", None]
    got = _one(spark, values, safe_double)
    assert got[:3] == [8.0, 7.5, 10.0]
    assert got[3:8] == [None] * 5
    assert got[8] != got[8]
    assert got[9:] == [None, None]


def test_safe_decimal_rounds_half_up_and_rejects_junk(spark):
    values = ["0.005", "24.004", " 60000", "1,250,000", "€45000", "55000-60000", "TBD", "250000000000", "-1"]
    got = _one(spark, values, lambda c: safe_decimal(c, 12, 2))
    assert got == [Decimal("0.01"), Decimal("24.00"), Decimal("60000.00"), None, None, None, None, None,
                   Decimal("-1.00")]


def test_safe_ratio_is_exact(spark):
    rows = [(Decimal("0.57"), Decimal("8")), (Decimal("1"), Decimal("3")), (Decimal("2"), Decimal("3")),
            (Decimal("5"), Decimal("0")), (None, Decimal("1")), (Decimal("-0.57"), Decimal("8"))]
    df = spark.createDataFrame(rows, "b decimal(12,2), h decimal(12,2)")
    got = [r[0] for r in df.select(safe_ratio("b", "h")).collect()]
    assert got == [Decimal("0.0713"), Decimal("0.3333"), Decimal("0.6667"), None, None, Decimal("-0.0713")]


def test_surrogate_key_treats_null_as_empty(spark):
    df = spark.createDataFrame([("E1", "P1", dt.date(2023, 3, 5)), ("E1", None, dt.date(2023, 3, 9))],
                               "e string, p string, d date")
    got = [r[0] for r in df.select(surrogate_key("e", "p", "d")).collect()]
    assert got == ["13292a7d92a436d15a4d437f275d5193", "2a35bc94f6d074cbf228eea82d0948fa"]


def test_ratio_of_large_totals_is_exact(spark):
    rows = [("126673.01", "380000.03"), ("99999999999999.99", "0.01"), ("-5.00", "3.00")]
    df = spark.createDataFrame(rows, "a string, b string").selectExpr("cast(a as decimal(16,2)) a", "cast(b as decimal(16,2)) b")
    got = [str(r[0]) for r in df.select(columns.safe_ratio("a", "b", precision=30)).collect()]
    assert got == ["0.3333", "9999999999999999.0000", "-1.6667"]


def test_white_space_around_values_is_ignored(spark):
    row = spark.createDataFrame([("8d\t", "\t8.5\n", "03/04/2023\t")], "a string, b string, c string").select(
        columns.safe_double("a"), columns.safe_double("b"), columns.parse_date_lenient("c").cast("string")
    )
    assert tuple(row.first()) == (None, 8.5, "2023-04-03")
