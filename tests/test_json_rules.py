"""JSON array detection and flattening, on texts made up for the tests."""

from __future__ import annotations

from ledgerline.functions.json import enable_last_duplicate_key_wins, is_json_array
from ledgerline.operators.nested import explode_payment_objects, explode_service_names, join_strings_by_key


def test_only_top_level_arrays_count(spark):
    texts = ["[]", " [1, {\"a\": 2}] ", "{\"a\": 1}", "\"[1]\"", "\"n/a\"", "7", "null", None, "", "NaN", "[1,"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r["a"] for r in df.select("i", is_json_array("t").alias("a")).orderBy("i").collect()]
    assert got == [True, True] + [False] * 9


def test_payment_elements_read_fields_as_text(spark):
    enable_last_duplicate_key_wins(spark)
    text = '[{"date": "2024-01-01", "status": " PAID ", "amount": 12.5}, 7, {"amount": "x", "amount": "3"}, {}]'
    df = spark.createDataFrame([("k", text), ("j", "[]"), ("m", '{"date": "x"}')], "key string, ph string")
    rows = explode_payment_objects(df, "ph", keep=("key",)).orderBy("element_index").collect()
    assert [(r.key, r.element_index) for r in rows] == [("k", 0), ("k", 1), ("k", 2), ("k", 3)]
    assert (rows[0].date_text, rows[0].status_text, rows[0].amount_text, rows[0].amount_is_number) == (
        "2024-01-01", " PAID ", "12.5", True)
    assert (rows[1].date_text, rows[1].status_text, rows[1].amount_text) == (None, None, None)
    assert rows[2].amount_text == "3"


def test_numbers_are_spelled_in_plain_digits(spark):
    """Only numbers: a string keeps its content."""
    spelled = {"1e10": "10000000000", "2.5e-7": "0.00000025", "1.5e15": "1500000000000000", "-1.25e1": "-12.5", "1e300": "1" + "0" * 300, '"1E5"': "1E5", "12.50": "12.5", "0": "0"}
    df = spark.createDataFrame([(i, f'[{{"amount": {t}}}]') for i, t in enumerate(spelled)], "key int, ph string")
    found = [r["amount_text"] for r in explode_payment_objects(df, "ph", keep=("key",)).orderBy("key").collect()]
    assert [t.rstrip("0").rstrip(".") if "." in t else t for t in found] == list(spelled.values())


def test_service_names_strip_quotes_and_blanks(spark):
    text = '[" DATA ", "\\"sms\\"", " ", null, "voice", "voice", 5]'
    df = spark.createDataFrame([("k", text), ("s", '"voice,sms"')], "key string, cs string")
    rows = explode_service_names(df, "cs", keep=("key",)).orderBy("element_index").collect()
    assert [(r.element_index, r.service) for r in rows] == [(0, "Data"), (1, "Sms"), (4, "Voice"), (5, "Voice"), (6, "5")]
    joined = join_strings_by_key(explode_service_names(df, "cs", keep=("key",)), "key", "element_index", "service", "s")
    assert joined.collect()[0]["s"] == "Data, Sms, Voice, Voice, 5"
