"""Column cleaning functions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vitrine.functions import cleaning as C


def _one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")


def _apply(spark, values, fn, dtype="string"):
    df = _one_column(spark, values, dtype)
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_strip_ws_removes_unicode_padding(spark):
    values = ["  abc  ", "\tabc\n", " abc　", "a b", "", None, "\r\n"]
    assert _apply(spark, values, C.strip_ws) == ["abc", "abc", "abc", "a b", "", None, ""]


def test_normalize_id(spark):
    values = [" ABCDEF ", "\tAbC\r\n", "   ", "", None, "x"]
    assert _apply(spark, values, C.normalize_id) == ["abcdef", "abc", None, None, None, "x"]


def test_clean_label_fills_blanks_and_recases(spark):
    values = [" sao paulo\n", "Rio", "", "  ", None, " belo horizonte"]
    out = _apply(spark, values, lambda c: C.clean_label(c, "upper", C.UNKNOWN_CITY))
    assert out == ["SAO PAULO", "RIO", "UNKNOWN_CITY", "UNKNOWN_CITY", "UNKNOWN_CITY", "BELO HORIZONTE"]


def test_clean_label_rejects_unknown_case(spark):
    with pytest.raises(ValueError):
        C.normalize_text("v", case="title")


def test_parse_amount(spark):
    values = ["70.00abc", "13,99", "-5", "n/a", "", None, " 12.345 ", "12.344", "0", "1.2.3", "7", "0.005"]
    expected = [Decimal("70.00"), Decimal("13.00"), None, None, None, None, Decimal("12.35"),
                Decimal("12.34"), Decimal("0.00"), Decimal("1.20"), Decimal("7.00"), Decimal("0.01")]
    assert _apply(spark, values, C.parse_amount) == expected


def test_parse_int(spark):
    values = ["5", " 5 ", "5.0", "", None, "+3", "-2", "0", "abc"]
    assert _apply(spark, values, C.parse_int) == [5, 5, None, None, None, 3, -2, 0, None]


def test_clean_date(spark):
    values = ["2017-10-02 10:56:33", "2017-10-02T10:56:33", " 2017-10-02 ", "n/a", "31/12/2017",
              "2017-02-30", "", None, "2017-10-02"]
    d = dt.date(2017, 10, 2)
    assert _apply(spark, values, C.clean_date) == [d, d, d, None, None, None, None, None, d]


def test_validate_id(spark):
    hex32 = "0123456789abcdef0123456789abcdef"
    dashed = "01234567-89ab-cdef-0123-456789abcdef"
    values = [hex32, dashed, hex32.upper(), "xyz", None]
    assert _apply(spark, values, C.validate_id) == [hex32, dashed, None, None, None]


def test_line_total_and_late_flag(spark):
    df = spark.createDataFrame(
        [(Decimal("1.10"), Decimal("2.25"), dt.date(2018, 1, 5), dt.date(2018, 1, 4)),
         (None, Decimal("2.25"), dt.date(2018, 1, 4), dt.date(2018, 1, 4)),
         (Decimal("0.00"), Decimal("0.00"), None, dt.date(2018, 1, 4))],
        "p decimal(18,2), f decimal(18,2), d date, e date")
    rows = df.select(C.line_total("p", "f").alias("t"), C.late_flag("d", "e").alias("late"),
                     C.delivery_days("d", "e").alias("days")).collect()
    assert [r.t for r in rows] == [Decimal("3.35"), None, Decimal("0.00")]
    assert [r.late for r in rows] == [True, False, False]
    assert [r.days for r in rows] == [1, 0, None]


def test_date_parts_names_and_label(spark):
    df = spark.createDataFrame([(dt.date(2017, 1, 1),), (dt.date(2018, 12, 31),)], "d date")
    parts, names = C.date_parts("d"), C.date_names("d")
    rows = df.select(parts["year"], parts["month"], parts["day"], names["month_name"], names["weekday"],
                     C.year_month_label(parts["year"], parts["month"])).collect()
    assert [tuple(r) for r in rows] == [(2017, 1, 1, "January", "Sunday", "2017-01"),
                                        (2018, 12, 31, "December", "Monday", "2018-12")]
