"""Edge cases of the numeric, date and rounding rules, on values made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions.dates import clean_date
from ledgerline.functions.numbers import (
    clean_age,
    clean_coordinate,
    clean_customer_id,
    clean_numeric_default,
    clean_payment_amount,
    rounded_mean,
    rounded_ratio,
)


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["out"] for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


def test_age_rounds_half_to_even_within_range(spark):
    values = ["30.5", "31.5", "0", "120", "120.4", "-5", " 30", "30.", "unknown", "", None, "30\n", "007"]
    expected = [30, 32, 0, 120, None, None, None, None, None, None, None, None, 7]
    assert _apply(spark, clean_age, values) == expected


def test_age_is_judged_by_all_its_digits(spark):
    values = ["120.00000000000000000001", "120.000", "30.50000000000000000001", "30.500", "31.500", "30.4999999999999999999", "9" * 40, "0" * 40 + "7.0"]
    assert _apply(spark, clean_age, values) == [None, 120, 31, 30, 32, 30, None, 7]


def test_numeric_default_reads_numbers_else_zero(spark):
    values = ["-35", "612.5", "n/a", "1e3", "", None, " 12 ", ".5", "1.5d", "0x10"]
    expected = [-35.0, 612.5, 0.0, 1000.0, 0.0, 0.0, 12.0, 0.5, 0.0, 0.0]
    assert _apply(spark, clean_numeric_default, values) == expected


def test_coordinates_keep_null(spark):
    assert _apply(spark, clean_coordinate, ["999", "0", "-13.229345", "n/a", None]) == [999.0, 0.0, -13.229345, None, None]


def test_customer_id_fits_32_bits(spark):
    values = ["010000024", " 12 ", "12.0", "N/A", "", None, "2147483647", "2147483648", "-7", "+8"]
    expected = [10000024, 12, None, None, None, None, 2147483647, None, -7, 8]
    assert _apply(spark, clean_customer_id, values) == expected


def test_dates_exact_iso_not_after_as_of(spark):
    values = ["2024-02-29", "2025-06-30", "2025-07-01", "2099-01-01", "2024-2-1", "--", "15/03/2023", "2023/03/15",
              "2023-02-30", "", None, "2024-01-01\n", " 2024-01-01", "0000-01-01"]
    got = _apply(spark, lambda c: clean_date(c, "2025-06-30"), values)
    assert got == [dt.date(2024, 2, 29), dt.date(2025, 6, 30)] + [None] * 12


def test_payment_amount_rounds_half_away_from_zero(spark):
    rows = [("10.005", False), ("20", False), ("12345678.5", True), ("-16.47", True), (".5", False), ("$5", False),
            ("unknown", False), (None, False), ("1e3", True), ("1e3", False), ("99999999999999999999.99", False)]
    df = spark.createDataFrame([(i, t, n) for i, (t, n) in enumerate(rows)], "i int, t string, n boolean")
    got = [r["a"] for r in df.select("i", clean_payment_amount("t", F.col("n")).alias("a")).orderBy("i").collect()]
    assert got == [Decimal(x) for x in
                   ["10.01", "20.00", "12345678.50", "0.00", "0.00", "0.00", "0.00", "0.00", "1000.00", "0.00", "0.00"]]


def test_rounded_ratio_is_exact(spark):
    df = spark.createDataFrame([(1, 2, 1), (1005, 1000, 2), (1, 3, 1), (2, 3, 1), (5, 0, 1), (-3, 2, 1)], "n long, d long, k int")
    got = [r["r"] for r in df.select(rounded_ratio(F.col("n"), F.col("d"), 2, "decimal(10,2)").alias("r")).collect()]
    assert got == [Decimal("0.50"), Decimal("1.01"), Decimal("0.33"), Decimal("0.67"), None, Decimal("-1.50")]


def test_rounded_mean_of_money(spark):
    df = spark.createDataFrame([(Decimal("2.01"), 2), (Decimal("0.05"), 10)], "s decimal(28,2), n long")
    got = [r["m"] for r in df.select(rounded_mean(F.col("s"), F.col("n"), 2, "decimal(28,2)", 2).alias("m")).collect()]
    assert got == [Decimal("1.01"), Decimal("0.01")]
