"""Histories, stored tables and movements over deliveries, against applying the deliveries one by one."""

from __future__ import annotations

import calendar
import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.json import enable_last_duplicate_key_wins
from ledgerline.operators.records import clean_record_key
from ledgerline.plans import deliveries
from ledgerline.plans.gold import Gold
from ledgerline.plans.jobs import CustomerJobs
from ledgerline.plans.records import summarized
from ledgerline.plans.refresh import GOLD_TABLES
from ledgerline.plans.silver import KEY, SILVER_COLUMNS, Silver, clean_keyed, payment_rows
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import RAW_COLUMNS, load_lookups, read_table

FOLDERS = ["odd", "sf0.01"]


def raw_of(spark, base):
    return read_table(spark, base, "raw_customer_versions", deliveries.DELIVERY_SCHEMA)


@pytest.fixture(scope="module", params=FOLDERS)
def given(request, spark, data_dir, params):
    """The folder, and its cleaned rows with their delivery, copies and all."""
    enable_last_duplicate_key_wins(spark)
    base = f"{data_dir}/{request.param}"
    keyed = clean_record_key(raw_of(spark, base), "record_uuid", KEY)
    return base, clean_keyed(keyed, load_lookups(spark, base), params, keep=("delivered_on",)).checkpoint()


def by_key_and_day(rows) -> dict:
    found = defaultdict(lambda: defaultdict(set))
    for r in rows:
        values = r.asDict()
        key, day = values.pop(KEY), values.pop("delivered_on")
        found[key][day].add(tuple(values.values()))
    return found


def brute_force_history(cleaned, params) -> set[tuple]:
    expected = set()
    for key, days in by_key_and_day(summarized(cleaned, params, keep=("delivered_on",)).collect()).items():
        order = sorted(days)
        for version in set().union(*days.values()):
            since, disputed = None, False
            for day in [*order, None]:
                if day is not None and version in days[day]:
                    since, disputed = since or day, disputed or len(days[day]) > 1
                elif since:
                    expected.add((key, since, day, disputed, *version))
                    since, disputed = None, False
    return expected


def test_history_has_every_range_of_every_version(spark, jobs, given, params):
    base, cleaned = given
    found = [tuple(r) for r in jobs.customer_360_history(spark, base).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force_history(cleaned, params)


def test_movements_add_up(spark, jobs, given, params):
    base, cleaned = given
    days = [r[0] for r in raw_of(spark, base).select("delivered_on").distinct().collect()]
    columns = ["key", "since", "until", "disputed", *deliveries.VERSION_COLUMNS]
    ranges = [dict(zip(columns, r, strict=True)) for r in brute_force_history(cleaned, params)]
    month, before, expected = min(days).replace(day=1), {}, Counter()
    while month <= max(days):
        end = month.replace(day=calendar.monthrange(month.year, month.month)[1])
        valid = defaultdict(list)
        for r in ranges:
            if r["since"] <= end and (r["until"] is None or end < r["until"]):
                valid[r["key"]].append(r)
        active = {k: v[0]["cleaned_operator"] for k, v in valid.items() if len(v) == 1 and v[0]["cleaned_status"] == "Active"}
        name = month.strftime("%Y-%m")
        for key in {*before, *active}:
            if key in before:
                expected[name, before[key], "opening"] += 1
            if key in active:
                expected[name, active[key], "closing"] += 1
            if key not in before or key not in active:
                expected[name, (active if key in active else before)[key], "joined" if key in active else "departed"] += 1
            elif before[key] != active[key]:
                expected[name, active[key], "switched_in"] += 1
                expected[name, before[key], "switched_out"] += 1
        before, month = active, end + dt.timedelta(days=1)
    rows = jobs.subscriber_movements(spark, base).collect()
    assert {(r["month"], r["cleaned_operator"], c): r[c] for r in rows for c in r.asDict() if c not in ("month", "cleaned_operator") and r[c]} == expected
    assert all(r["closing"] == r["opening"] + r["joined"] + r["switched_in"] - r["departed"] - r["switched_out"] for r in rows)


def one_by_one(cleaned) -> tuple[dict, dict]:
    """Each delivery's counts, and the stored rows after each delivery."""
    stored, log, states = {}, {}, {}
    days = by_key_and_day(cleaned.collect())
    for day in sorted({d for own in days.values() for d in own}):
        counts = Counter()
        for key, own in days.items():
            if len(own.get(day, ())) > 1:
                counts["conflicting"] += 1
            elif day in own:
                (row,) = own[day]
                counts["inserted" if key not in stored else "unchanged" if stored[key] == row else "updated"] += 1
                stored = {**stored, key: row}
        log[day], states[day] = counts, stored
    return log, states


def test_log_and_stored_rows_match_single_steps(spark, given, params, tmp_path):
    base, cleaned = given
    log, states = one_by_one(cleaned)
    jobs = CustomerJobs(params, output_root=f"{tmp_path}")
    found = {r["delivered_on"]: r for r in jobs.incremental_refresh(spark, base).collect()}
    received = Counter(r[0] for r in raw_of(spark, base).select("delivered_on").collect())
    usable = Counter(r["delivered_on"] for r in cleaned.select("delivered_on").collect())
    assert {d: (r["received"], r["rejected"]) for d, r in found.items()} == {d: (n, n - usable[d]) for d, n in received.items()}
    assert all(found[d][c] == log.get(d, {}).get(c, 0) for d in found for c in deliveries.CHANGES)
    stored = TableStore(spark, f"{tmp_path}").read("silver", "silver_cleaned_customers")
    last = states[max(states)]
    assert {r[0]: tuple(r)[1:] for r in stored.collect()} == last and stored.count() == len(last)


def test_payments_see_the_plan_of_their_day(spark, jobs, given, params):
    base, cleaned = given
    _, states = one_by_one(cleaned)
    last = states[max(states)]
    history = SILVER_COLUMNS.index("payment_history") - 1
    plan, operator = (SILVER_COLUMNS.index(c) - 1 for c in ("cleaned_plan_type", "cleaned_operator"))
    rows = spark.createDataFrame([(k, row[history]) for k, row in last.items()], f"{KEY} string, payment_history string")
    expected = set()
    for r in payment_rows(rows, params, keep_index=True).filter("payment_date is not null").collect():
        day = max((d for d in states if d <= r["payment_date"]), default=None)
        held = states[day].get(r[KEY]) if day else None
        expected.add((r[KEY], r["element_index"], r["payment_date"], r["payment_amount"], held and held[plan], held and held[operator], held is not None))
    found = [tuple(r) for r in jobs.plan_at_payment(spark, base).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_a_stopped_refresh_changes_nothing_and_repeats_nothing(spark, data_dir, params, tmp_path, monkeypatch):
    """Deliveries that come in two runs, the second stopped before its last write and run again."""
    base = f"{data_dir}/sf0.01"
    enable_last_duplicate_key_wins(spark)
    raw, lookups = raw_of(spark, base), load_lookups(spark, base)
    whole = CustomerJobs(params, output_root=f"{tmp_path}/whole").incremental_refresh(spark, base)
    first = deliveries.apply_deliveries(TableStore(spark, f"{tmp_path}/parts"), raw.filter("delivered_on < '2025-01-31'"), lookups, params)
    before = sorted(first.collect())
    stopped = TableStore(spark, f"{tmp_path}/parts")
    stage = stopped.stage

    def failing(df, layer, name):
        if name == "log":
            raise RuntimeError("stopped")
        return stage(df, layer, name)

    monkeypatch.setattr(stopped, "stage", failing)
    with pytest.raises(RuntimeError, match="stopped"):
        deliveries.apply_deliveries(stopped, raw, lookups, params)
    assert sorted(TableStore(spark, f"{tmp_path}/parts").read("deliveries", "log").collect()) == before
    for _ in range(2):
        store = TableStore(spark, f"{tmp_path}/parts")
        assert sorted(deliveries.apply_deliveries(store, raw, lookups, params).collect()) == sorted(whole.collect())
    with pytest.raises(ValueError, match="2024-08-15"):
        late = raw.limit(1).withColumn("delivered_on", F.lit("2024-08-15").cast("date"))
        deliveries.apply_deliveries(store, late, lookups, params)

    other = TableStore(spark, f"{tmp_path}/whole")
    for layer, name in [("silver", "silver_customers_full"), ("deliveries", "quarantine"), *(("gold", t) for t in GOLD_TABLES)]:
        assert Counter(map(str, store.read(layer, name).collect())) == Counter(map(str, other.read(layer, name).collect())), name
    kept = store.read("silver", "silver_cleaned_customers")
    rebuilt = Silver(spark.createDataFrame([], ", ".join(f"{c} string" for c in RAW_COLUMNS)), lookups, params)
    rebuilt.__dict__.update({"cleaned": kept, "keyed": kept.select(KEY, "payment_history", "contracted_services")})
    revenue = Gold(rebuilt).revenue_summary
    assert Counter(map(str, revenue.collect())) == Counter(map(str, store.read("gold", "gold_revenue_summary").collect()))
