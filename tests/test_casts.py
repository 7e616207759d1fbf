"""Typed conversions of feed text, value by value."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedvault.functions import casts

BOOLS = [("true", True), ("TRUE", True), ("True", True), ("false", False), ("1", False), ("yes", False),
         (" true", False), ("TRUE ", False), ("", None), (None, None)]
INTS = [("7", 7, True), ("+7", 7, True), ("007", 7, True), (" 7 ", 7, True), ("\t7\n", 7, True),
        ("1_000", 1000, True), ("-3", -3, True), ("1.0", None, None), ("x", None, None), ("_1", None, None),
        ("1__0", None, None), ("1_", None, None), ("", None, None), (None, None, None), ("٣", None, None),
        ("3000000000", 3000000000, False), ("2147483647", 2147483647, True), ("-2147483648", -2147483648, True),
        ("2147483648", 2147483648, False), ("99999999999999999999999", None, False)]
DATES = [("9.7.2025", dt.date(2025, 7, 9), False), ("09.07.2025", dt.date(2025, 7, 9), False),
         ("17.09.2024 0:00:00", dt.date(2024, 9, 17), False), ("2024-09-17", None, False), ("9.2024", None, False),
         ("31.02.2024", None, True), ("a.b.c", None, True), ("1.1.24", None, True), ("29.02.2024", dt.date(2024, 2, 29), False),
         ("", None, False), (None, None, False), ("1.2.3.4", None, False)]
VERSIONS = [("2025-03-01 10:00:00", dt.datetime(2025, 3, 1, 10, 0)), ("2025-02-30 10:00:00", None),
            (" 2025-03-01 10:00:00", None), ("2025-03-01T10:00:00", None), ("2025-03-01", None),
            ("2025-03-01 24:00:00", None), (None, None)]


def values(spark, raws, expr):
    df = spark.createDataFrame([(r,) for r in raws], "raw string")
    return [r[0] for r in df.select(expr(F.col("raw"))).collect()]


def test_booleans(spark):
    assert values(spark, [b[0] for b in BOOLS], casts.to_bool) == [b[1] for b in BOOLS]


def test_integers(spark):
    raws = [i[0] for i in INTS]
    assert values(spark, raws, casts.int_value) == [i[1] if i[1] is None or abs(i[1]) < 2**63 else None for i in INTS]
    assert values(spark, raws, casts.int_fits) == [i[2] for i in INTS]
    assert values(spark, raws, casts.to_int) == [i[1] if i[2] else None for i in INTS]


def test_dates(spark):
    raws = [d[0] for d in DATES]
    assert values(spark, raws, casts.to_date_dmy) == [d[1] for d in DATES]
    assert values(spark, raws, casts.impossible_date) == [d[2] for d in DATES]


@pytest.mark.parametrize("raw,want", VERSIONS)
def test_versions(spark, raw, want):
    assert values(spark, [raw], casts.to_version) == [want]
