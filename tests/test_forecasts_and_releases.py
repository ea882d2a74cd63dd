"""Forecasts against a plain computation, and tables released under new lookups."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import forecasts, releases
from ledgerline.plans.jobs import CustomerJobs
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import load_lookups
from ledgerline.streaming.jobs import UpsertLog


def brute_force_forecasts(counts: dict, as_of) -> dict:
    """``counts`` by (operator, month number)."""
    coming, found, best = as_of.year * 12 + as_of.month, {}, {}
    operators = {o for o, _ in counts}
    for origin in (coming - 24, coming - 12, coming):
        ways = {}
        for o in operators:
            if not any(counts.get((o, m)) for m in range(coming - 600, origin)):
                continue
            for m in range(origin, origin + 12):
                ways[o, m] = [
                    mean
                    for y in forecasts.YEARS
                    for mean in (sum(counts.get((o, t), 0) for t in range(origin - 12 * y, origin)) / 12 / y, sum(counts.get((o, m - 12 * k), 0) for k in range(1, y + 1)) / y)
                ]
        errors = [round(sum(abs(w[i] - counts.get(k, 0)) for k, w in ways.items()), 6) for i in range(2 * len(forecasts.YEARS))]
        if origin > coming - 24:
            found |= {(f"{m // 12}-{m % 12 + 1:02}", o, origin < coming): (counts.get((o, m), 0) if origin < coming else None, w[best.get(origin, 1)]) for (o, m), w in ways.items()}
        best = {origin + 12: errors.index(min(errors))} if ways else {}
    return found


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_forecasts(spark, jobs, data_dir, params, folder):
    trends = jobs.gold_acquisition_trends(spark, f"{data_dir}/{folder}").collect()
    counts = {(o, int(m[:4]) * 12 + int(m[5:]) - 1): n for m, o, n in trends}
    expected = brute_force_forecasts(counts, params.as_of)
    rows = jobs.acquisition_forecast(spark, f"{data_dir}/{folder}").collect()
    found = {tuple(r)[:3]: tuple(r)[3:] for r in rows}
    assert found.keys() == expected.keys() and len(rows) == len(found)
    assert all(found[k][0] == a and found[k][1] == pytest.approx(f) for k, (a, f) in expected.items())
    last_year = sum(abs(counts.get((o, int(m[:4]) * 12 + int(m[5:]) - 13), 0) - found[m, o, h][0]) for m, o, h in found if h)
    assert sum(abs(f - a) for (_, _, held), (a, f) in found.items() if held) <= last_year + 5


def test_a_release_reports_changes_and_can_be_taken_back(spark, data_dir, params, tmp_path):
    base, jobs = f"{data_dir}/odd", CustomerJobs(params, output_root=f"{tmp_path}")
    found = {r["table_name"]: r for r in jobs.mapping_release(spark, base).collect()}
    assert len(found) == len(releases.TABLES)
    store = TableStore(spark, f"{tmp_path}")

    def stored() -> dict:
        return {name: Counter(map(str, store.read(layer, name).collect())) for layer, name in releases.TABLES}

    after = stored()
    lookups = {name: store.read("lookups", name).count() for name in load_lookups(spark, base).tables}
    store.roll_back()
    before = stored()
    for name, r in found.items():
        gone, come = before[name] - after[name], after[name] - before[name]
        assert tuple(r)[1:] == (before[name].total(), after[name].total(), gone.total(), come.total()), name
    assert before["silver_cleaned_customers"] == Counter(map(str, jobs.silver_cleaned_customers(spark, base).collect()))
    assert found["silver_cleaned_customers"]["added"] > 0 == found["silver_services_list"]["added"] == found["silver_exploded_payment_history"]["added"]
    added = jobs.suggest_mapping_candidates(spark, base).count()
    assert sum(lookups.values()) == added + sum(t.count() for t in load_lookups(spark, base).tables.values())


def test_change_sets_are_summed_up(spark, tmp_path, monkeypatch):
    """Also where a batch is written twice after a stop, and where readers look back."""
    monkeypatch.setattr(UpsertLog, "SUMMED_UP_EVERY", 3)
    rows = spark.createDataFrame([(k, 0) for k in (None, 1, 2, 3)], "k int, v int")
    log = UpsertLog(spark, f"{tmp_path}/log", ("k",), rows.schema)
    expected = {}
    for batch in range(8):
        for value in (100, batch):
            log.write(rows.filter(F.coalesce("k", F.lit(0)) <= batch % 4).withColumn("v", F.lit(value)), batch)
            assert {r["k"]: r["v"] for r in log.current(before=batch).collect()} == expected
        expected = expected | {k: batch for k in (None, 1, 2, 3) if (k or 0) <= batch % 4}
        assert {r["k"]: r["v"] for r in log.current().collect()} == expected


def test_changes_are_counted_without_sending_texts(spark, capsys):
    schema = "a string, b string, n double"
    before = spark.createDataFrame([("x", None, 1.0), ("x", None, 1.0), (None, "x", 1.0), ("ab", "c", None)], schema)
    after = spark.createDataFrame([("x", None, 1.0), (None, "x", 1.0), (None, "x", 1.0), ("a", "bc", None), (None, None, None)], schema)
    changes = releases.row_changes(before, after)
    assert [tuple(r) for r in changes.collect()] == [(4, 5, 2, 3)]
    capsys.readouterr()
    changes.explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(__digest" in plan and "hashpartitioning(a#" not in plan


def test_stored_tables_keep_repeated_texts_small(spark, tmp_path):
    """Long texts that come once per payment, as in the joined silver table."""
    texts = spark.range(3000).select(F.explode(F.array_repeat(F.concat(*(F.sha2(F.concat("id", F.lit(i)), 256) for i in range(8))), 10)).alias("t"))
    TableStore(spark, f"{tmp_path}/kept").write(texts, "silver", "t")
    texts.write.option("compression", "snappy").parquet(f"{tmp_path}/plain")
    kept, plain = (sum(f.stat().st_size for f in (tmp_path / d).rglob("*.parquet")) for d in ("kept", "plain"))
    assert kept < 0.75 * plain
