"""The joined silver table and kept records: how rows of a key meet."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ledgerline.plans.records import deduplicated
from ledgerline.plans.silver import KEY, SILVER_COLUMNS, customers_full


def exchanges(df, capsys) -> list[str]:
    """The lines of a plan that send rows by hash."""
    capsys.readouterr()
    df.explain()
    return [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]


def silver_rows(spark):
    """Made-up records: key k has k rows, in which copies, versions, and histories without payments occur."""
    pay = '[{"date": "2025-01-0%d", "status": "paid", "amount": %d}]'
    rows = [(f"k{k}", pay % (i % 2 + 1, k) if i % 3 else "[]", '["voice"]' if i % 2 else None, i // 2) for k in range(1, 8) for i in range(k)]
    found = spark.createDataFrame(rows, f"{KEY} string, payment_history string, contracted_services string, cleaned_age int")
    rest = [F.lit(None).cast("string").alias(c) for c in SILVER_COLUMNS if c not in found.columns]
    return found.select("*", *rest).select(*SILVER_COLUMNS)


def test_frequent_and_usual_keys_are_joined_alike(spark, params, capsys):
    rows = silver_rows(spark)
    full = [Counter(map(str, customers_full(rows, params, most=most).collect())) for most in (0, 3, 100)]
    assert full[0] == full[1] == full[2] and full[0].total() > rows.count()
    rows_of = Counter(r[KEY] for r in rows.collect())
    paid = Counter(r[KEY] for r in rows.collect() if r["payment_history"] != "[]")
    assert full[0].total() == sum(n * max(1, paid[k]) for k, n in rows_of.items())


def test_rows_of_usual_keys_travel_once(spark, capsys):
    usual = [line for line in exchanges(deduplicated(silver_rows(spark)), capsys) if "REPARTITION" in line]
    assert len(usual) == 1
    kept = {r[KEY] for r in deduplicated(silver_rows(spark)).collect()}
    assert kept == {"k1"}
