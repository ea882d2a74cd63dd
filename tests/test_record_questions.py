"""Service bundles, nearest cities, odd payments, the revenue cube and customer sketches against brute force."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations
from statistics import median

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.nested import explode_service_names
from ledgerline.plans import places
from ledgerline.plans.records import deduplicated
from ledgerline.plans.silver import KEY, payment_rows
from ledgerline.functions.text import title


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def given(request, spark, jobs, data_dir):
    base = f"{data_dir}/{request.param}"
    cleaned = jobs.silver_cleaned_customers(spark, base).checkpoint()
    return base, cleaned, deduplicated(cleaned).checkpoint()


def test_bundle_rules_match_brute_force(spark, jobs, given):
    base, _, kept = given
    baskets = defaultdict(set)
    for r in explode_service_names(kept, keep=(KEY,)).collect():
        baskets[r[KEY]].add(r["service"])
    counts, size, frequent = Counter(), 1, True
    while frequent:
        found = Counter(c for b in baskets.values() for c in combinations(sorted(b), size) if size == 1 or all(s in counts for s in combinations(c, size - 1)))
        frequent = {c: n for c, n in found.items() if 100 * n >= len(baskets)}
        counts, size = counts | Counter(frequent), size + 1
    expected = {}
    for services, n in counts.items():
        for consequent in services if len(services) > 1 else ():
            others = tuple(s for s in services if s != consequent)
            confidence = n / counts[others]
            expected[", ".join(others), consequent] = (n, n / len(baskets), confidence, confidence / (counts[consequent,] / len(baskets)))
    found = {(r[0], r[1]): tuple(r)[2:] for r in jobs.service_bundle_rules(spark, base).collect()}
    assert found.keys() == expected.keys() and expected
    assert all(found[k] == pytest.approx(v, rel=1e-12) for k, v in expected.items())


def test_nearest_cities_match_brute_force(spark, jobs, given):
    base, _, kept = given
    cities = spark.read.parquet(f"{base}/city_country_mapping.parquet").select("*", title("city").alias("name")).collect()
    rows = [r for r in kept.collect() if r["cleaned_latitude"] is not None and r["cleaned_longitude"] is not None]
    rows = [r for r in rows if abs(r["cleaned_latitude"]) <= 90 and abs(r["cleaned_longitude"]) <= 180 and (r["cleaned_latitude"], r["cleaned_longitude"]) != (0, 0)]
    centres = {}
    for c in cities:
        inside = [r for r in rows if r["cleaned_city"] == c["name"]]
        if inside:
            centres[c["city"], c["correct_country"]] = [median(r[p] for r in inside) for p in places.POSITION]

    def km(r, centre) -> float:
        (a, b), (c, d) = (map(math.radians, (r["cleaned_latitude"], r["cleaned_longitude"])), map(math.radians, centre))
        return 6371 * math.acos(max(-1, min(1, math.sin(a) * math.sin(c) + math.cos(a) * math.cos(c) * math.cos(b - d))))

    expected = {r[KEY]: min((km(r, at), *city) for city, at in centres.items()) for r in rows if r["cleaned_city"] not in {c["name"] for c in cities}}
    found = {r[KEY]: r for r in jobs.city_from_coordinates(spark, base).collect()}
    assert found.keys() == expected.keys() and expected
    for key, (distance, city, country) in expected.items():
        assert (found[key]["nearest_city"], found[key]["correct_country"]) == (city, country)
        assert found[key]["distance_km"] == pytest.approx(distance, rel=1e-6, abs=1e-3)


def test_medians_of_even_odd_and_repeated_values(spark):
    groups = {"a": [1.0], "b": [1.0, 2.0], "c": [5.0] * 9 + [1.001, 1.002], "d": [0.5, 0.501, 0.502, 0.503], "e": [-3.0, 7.25, 7.25, 90.0], "f": [-1.005, -1.001, 4.0]}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double")
    assert {r["g"]: r["v"] for r in places.medians(rows, "g", "v").collect()} == pytest.approx({g: median(v) for g, v in groups.items()})


def test_odd_payments_match_brute_force(spark, jobs, given, params):
    base, _, kept = given
    paid = defaultdict(list)
    for r in payment_rows(kept, params, keep_index=True).filter("payment_date is not null and payment_amount > 0").select("*", F.add_months("payment_date", -6).alias("since")).collect():
        paid[r[KEY]].append(r)
    expected = set()
    for rows in paid.values():
        for r in rows:
            earlier = [o["payment_amount"] for o in rows if r["since"] <= o["payment_date"] < r["payment_date"]]
            if len(earlier) >= 3 and not median(earlier) / 2 <= r["payment_amount"] <= 2 * median(earlier):
                expected.add((r[KEY], r["element_index"], r["payment_date"], r["payment_amount"], len(earlier), Decimal(median(earlier)).quantize(Decimal("0.001"))))
    found = [tuple(r) for r in jobs.payment_anomalies(spark, base).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_status_mix_follows_the_rows_that_hold_the_payments(spark, jobs, given, params):
    base, cleaned, _ = given
    held = cleaned.select(F.to_json(F.struct("cleaned_operator")).alias(KEY), "payment_history")
    counts = Counter((json.loads(r[KEY]).get("cleaned_operator"), r["payment_status"]) for r in payment_rows(held, params).collect())
    totals = Counter()
    for (operator, _), n in counts.items():
        totals[operator] += n
    expected = {k: (n, (Decimal(100 * n) / totals[k[0]]).quantize(Decimal("0.01"), ROUND_HALF_UP)) for k, n in counts.items()}
    assert {(r[0], r[1]): (r[2], r[3]) for r in jobs.payment_status_mix_by_operator(spark, base).collect()} == expected


def test_cube_has_every_subtotal(spark, jobs, given):
    base, *_ = given
    records = jobs.customer_360(spark, base).collect()
    columns = {"country": "cleaned_country", "operator": "cleaned_operator", "plan": "cleaned_plan_type"}
    groups = defaultdict(list)
    for r in records:
        for size in range(4):
            for used in combinations(columns, size):
                groups[", ".join(used), *(r[c] if name in used else None for name, c in columns.items())].append(r)
    expected = {k: (len(g), len({r["cleaned_customer_id"] for r in g} - {None}), sum(r["total_paid"] for r in g)) for k, g in groups.items()}
    found = jobs.revenue_cube(spark, base).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found} == expected and len(found) == len(expected)


def test_sketches_are_close_for_every_span(spark, jobs, given, params):
    base, cleaned, _ = given
    known = cleaned.filter("cleaned_customer_id is not null").select(F.col("cleaned_customer_id").cast("string").alias(KEY), "payment_history")
    months = defaultdict(set)
    for r in payment_rows(known, params).filter("payment_date is not null and payment_amount > 0").collect():
        months[r["payment_date"].strftime("%Y-%m")].add(r[KEY])
    found = {(r[0], r[1]): r[2] for r in jobs.active_customer_sketches(spark, base).collect()}
    assert found.keys() == {(a, b) for a in months for b in months if a <= b}
    for first in months:
        seen = set()
        for last in sorted(m for m in months if m >= first):
            seen |= months[last]
            assert abs(found[first, last] - len(seen)) <= 0.05 * len(seen) + 2
