"""Edge cases of the text cleaning rules, on values made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.functions.text import (
    capitalize_words,
    clean_device_model,
    clean_email,
    clean_plan_type,
    normalized_category,
    title,
)


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["out"] for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


def test_title_capitalises_every_letter_digit_run(spark):
    values = [" o'neil mary-ann ", "MARÉSIA", "k0m", "\tvaldoria", " ", "", None, "x5G", "a  b", "san-ILDESO (norte)"]
    expected = ["O'Neil Mary-Ann", "Marésia", "K0m", "\tValdoria", None, None, None, "X5g", "A  B", "San-Ildeso (Norte)"]
    assert _apply(spark, title, values) == expected


def test_title_is_idempotent_and_ignores_case(spark):
    values = ["o'neil", "O'NEIL", "ciudad de méxico", "CIUDAD DE MÉXICO", "pto-de_luna"]
    once = _apply(spark, title, values)
    twice = _apply(spark, lambda c: title(title(c)), values)
    assert once == twice
    assert once[0] == once[1] and once[2] == once[3]


def test_capitalize_keeps_blank_and_spaces(spark):
    assert _apply(spark, capitalize_words, ["", "  ", None, "ab cd"]) == ["", "  ", None, "Ab Cd"]
    assert _apply(spark, normalized_category, [" ", " vexa ", None]) == ["", "Vexa", None]


def test_plan_type_drops_hyphens_and_underscores(spark):
    values = ["PRE_PAID", "pos-tpaid", "pre paid", "-_", None, " flex_i "]
    assert _apply(spark, clean_plan_type, values) == ["Prepaid", "Postpaid", "Pre Paid", None, None, "Flexi"]


def test_device_model_keeps_ascii_letters_digits_spaces(spark):
    values = ["###", "galaxy-s21!", "iPhone 13", "X12 · 5G", "edición", " ", None, "a" * 1500]
    expected = ["", "Galaxys21", "Iphone 13", "X12  5g", "Edicin", None, None, "A" + "a" * 1499]
    assert _apply(spark, clean_device_model, values) == expected


def test_email_trimmed_not_validated(spark):
    # Addresses made up for the test.
    values = [" A@Example.test", "   ", None, "no-at-sign "]
    assert _apply(spark, clean_email, values) == ["A@Example.test", None, None, "no-at-sign"]


def test_every_word_starts_with_an_upper_case_letter(spark):
    """Also where Unicode has a title case of its own, whatever else the text holds."""
    assert _apply(spark, capitalize_words, ["ǆabc x", "ǆabc-x", "ǅABC X"]) == ["Ǆabc X", "Ǆabc-X", "Ǆabc X"]
