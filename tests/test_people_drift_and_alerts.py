"""Master rows of customers, drift between deliveries and overdue payments, against brute force."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.json import enable_last_duplicate_key_wins
from ledgerline.functions.text import title
from ledgerline.operators.records import clean_record_key, standardize_categories
from ledgerline.operators.graph import connected_components
from ledgerline.plans import deliveries, drift, identity
from ledgerline.plans.jobs import CustomerJobs
from ledgerline.plans.silver import KEY, clean_keyed, payment_rows
from ledgerline.sources.tables import load_lookups, read_raw, read_table
from ledgerline.streaming import jobs as streams


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_master_rows_say_what_most_records_say(spark, jobs, base):
    rows = standardize_categories(clean_record_key(read_raw(spark, base), "record_uuid", KEY).distinct(), load_lookups(spark, base))
    rows = rows.select(KEY, title("first_name"), title("last_name"), identity.email_key(), identity.phone_key(), "cleaned_country", "cleaned_city").collect()
    entity = {r[0]: r["entity_id"] for r in jobs.customer_entity_resolution(spark, base).collect()}
    paid, members, said = Counter(), defaultdict(set), defaultdict(Counter)
    for r in jobs.customer_360(spark, base).collect():
        paid[entity[r[KEY]]] += r["total_paid"]
    for key, *values in rows:
        members[entity[key]].add(key)
        for group in (slice(0, 2), slice(2, 3), slice(3, 4), slice(4, 6)):
            said[entity[key], group.start][tuple(values[group])] += 1

    def most(counts: Counter) -> tuple:
        whole = {c: n for c, n in counts.items() if None not in c} or counts
        return min(whole, key=lambda c: (-whole[c], [(v is None, v or "") for v in c]))

    expected = {e: (len(keys), paid[e], *(v for g in (0, 2, 3, 4) for v in most(said[e, g]))) for e, keys in members.items()}
    found = jobs.customer_master(spark, base).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)


def test_drift_matches_brute_force(spark, jobs, params, base):
    enable_last_duplicate_key_wins(spark)
    keyed = clean_record_key(read_table(spark, base, "raw_customer_versions", deliveries.DELIVERY_SCHEMA), "record_uuid", KEY)
    rows = clean_keyed(keyed, load_lookups(spark, base), params, keep=("delivered_on",)).collect()
    expected = {}
    for day in sorted({r["delivered_on"] for r in rows})[1:]:
        for c in (*drift.TEXT_COLUMNS, *drift.NUMBER_COLUMNS):
            sides = [[r[c] for r in rows if r["delivered_on"] == day], [r[c] for r in rows if r["delivered_on"] < day]]
            nulls = [side.count(None) / len(side) for side in sides]
            now, earlier = counts = [Counter(v for v in side if v is not None) for side in sides]
            gap, distance = [0, 0], None
            if now and earlier:
                gaps = []
                for v in sorted({*now, *earlier}):
                    shares = [side[v] / side.total() for side in counts]
                    gap = [g + s for g, s in zip(gap, shares, strict=True)]
                    gaps.append(abs(shares[0] - shares[1]) / 2 if c in drift.TEXT_COLUMNS else abs(gap[0] - gap[1]))
                distance = sum(gaps) if c in drift.TEXT_COLUMNS else max(gaps)
            expected[day, c] = (*nulls, len(now.keys() - earlier.keys()), distance)
    found = {(r[0], r[1]): tuple(r)[2:] for r in jobs.delivery_drift_report(spark, base).collect()}
    assert found.keys() == expected.keys() and expected
    for k, values in expected.items():
        assert found[k][2] == values[2] and (found[k][3] is None) == (values[3] is None), k
        assert [v or 0 for v in found[k]] == pytest.approx([v or 0 for v in values], abs=1e-9), k


def overdue(rows, latest: dt.date) -> set[tuple]:
    paid, month = defaultdict(set), dt.timedelta(days=30)
    for r in rows:
        if r["payment_status"] == "Paid":
            paid[r[KEY]].add(r["payment_date"])
    late = (r for r in rows if r["payment_status"] == "Pending" and latest > r["payment_date"] + month)
    return {(r[KEY], r["payment_date"], r["payment_amount"], r["payment_date"] + dt.timedelta(days=31)) for r in late if not any(r["payment_date"] < p <= r["payment_date"] + month for p in paid[r[KEY]])}


def test_alerts_after_each_batch_match_brute_force(spark, params, base, tmp_path):
    """Deliveries land latest first, one by one, with a restart between them, so alerts are raised and withdrawn."""
    enable_last_duplicate_key_wins(spark)
    raw = read_table(spark, base, "raw_customer_versions", deliveries.DELIVERY_SCHEMA)
    payments = payment_rows(clean_record_key(raw, "record_uuid", KEY).select(KEY, "payment_history"), params).filter("payment_date is not null").collect()
    days = sorted(r[0] for r in raw.select("delivered_on").distinct().collect())
    jobs, landing, seen = CustomerJobs(params, output_root=f"{tmp_path}/store"), f"{tmp_path}/landing", []
    for part in (days[4:6], days[9:], [*days[:4], *days[6:9]]):
        raw.filter(F.col("delivered_on").isin(part)).coalesce(1).write.mode("append").parquet(landing)
        seen += part
        found = [tuple(r) for r in jobs.stream_overdue_payments(spark, landing).collect()]
        so_far = raw.filter(F.col("delivered_on").isin(seen))
        rows = payment_rows(clean_record_key(so_far, "record_uuid", KEY).select(KEY, "payment_history"), params).filter("payment_date is not null").collect()
        assert len(found) == len(set(found)) and set(found) == overdue(rows, max(seen))
    assert set(found) == overdue(payments, days[-1])
    log = streams.UpsertLog(spark, f"{tmp_path}/store/gold/unpaid_payments", (KEY, "period"), streams.UNPAID_SCHEMA)
    first = raw.filter(F.col("delivered_on").isin(days[4:6]))
    rows = payment_rows(clean_record_key(first, "record_uuid", KEY).select(KEY, "payment_history"), params).filter("payment_date is not null").collect()
    assert {tuple(r) for r in streams.overdue_payments(log, before=1).collect()} == overdue(rows, days[5])


def test_links_of_one_node_take_no_part(spark):
    """Their nodes still get a component of their own."""
    nodes = spark.createDataFrame([(n,) for n in "abcde"], "node string")
    edges = spark.createDataFrame([("a", "1"), ("b", "1"), ("b", "2"), ("c", "2"), ("d", "3"), ("d", "3")], "node string, link string")
    assert dict(map(tuple, connected_components(spark, nodes, edges).collect())) == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e"}
