"""The business statements over four records made up for the test, with answers worked out by hand.

``u1`` has three payments of 30.01 together, one late and one pending; ``u2`` has no customer number
and two payments of 40.00 together, one failed; ``u3`` has none. A fourth record has an invalid key.
Summaries count a record once per payment, so sums over them weigh u1 three times and u2 twice.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from ledgerline.plans import insights
from ledgerline.plans.gold import Gold
from ledgerline.plans.refresh import store_insights
from ledgerline.plans.silver import Silver, spread_join
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import LOOKUP_NAMES, RAW_SCHEMA, Lookups, lookup_schema

LOOKUPS = {
    "country_mapping": [("Mar", "Marésia")],
    "city_mapping": [("Arlen", "Port Arlen")],
    "operator_mapping": [("V3xa", "Vexa")],
    "plan_type_mapping": [("Ctrl", "Control"), ("Pre", "Prepaid")],
    "status_mapping": [("Activo", "Active"), ("Ok", "Valid")],
    "city_country_mapping": [("Port Arlen", "Valdoria")],
}
RECORDS = [
    {
        "record_uuid": "u1", "customer_id": "1", "age": "30.5", "city": " arlen ", "country": "mar", "operator": "v3xa", "plan_type": "post-paid",
        "status": "activo", "credit_score": "600", "registration_date": "2023-01-15", "device_brand": "orbis", "contracted_services": '["sms", " DATA "]',
        "payment_history": '[{"date": "2024-01-01", "status": "paid", "amount": 10.005}, {"date": "2024-02-01", "status": "LATE", "amount": "20"},'
        ' {"date": "2099-01-01", "status": " pending ", "amount": -5}]',
    },
    {
        "record_uuid": "u2", "customer_id": "", "age": "150", "country": "mar", "operator": "KOM", "plan_type": "ctrl", "status": "ok",
        "registration_date": "15/03/2023", "device_brand": "ORBIS", "contracted_services": '["data", "sms"]',
        "payment_history": '[{"date": "2024-03-01", "status": "failed", "amount": 40}, 7]',
    },
    {
        "record_uuid": "u3", "customer_id": "3", "age": "31.5", "country": "cordillán", "operator": "telira", "plan_type": "pre", "status": "suspended",
        "credit_score": "601", "registration_date": "2023-01-31", "device_brand": "lumo", "contracted_services": '"voice,sms"', "payment_history": '{"amount": 5}',
    },
    {"record_uuid": "invalid-uuid-9", "customer_id": "9", "country": "mar", "registration_date": "2023-01-31", "status": "activo"},
]


@pytest.fixture(scope="module")
def gold(spark, params) -> Gold:
    raw = spark.createDataFrame([tuple(r.get(c) for c in RAW_SCHEMA.names) for r in RECORDS], RAW_SCHEMA)
    lookups = Lookups({name: spark.createDataFrame(LOOKUPS.get(name, []), lookup_schema(name)) for name in LOOKUP_NAMES})
    return Gold(Silver(raw, lookups, params))


ANSWERS = {
    "arpu_by_plan": {("Postpaid", "30.01"), ("Control", "0.00"), ("Prepaid", "0.00")},
    "revenue_by_country": {("Marésia", "40.00"), ("Valdoria", "30.01"), ("Cordillán", "0.00")},
    "segment_revenue_by_country": {("Valdoria", "90.03"), ("Marésia", "80.00"), ("Cordillán", "0.00")},
    "segment_revenue_by_age_group": {("18-30", "90.03"), ("31-50", "0.00")},
    "segment_revenue_by_operator": {("Vexa", "90.03"), ("Kom", "80.00"), ("Telira", "0.00")},
    "customers_by_country": {("Valdoria", 1), ("Cordillán", 1), ("Marésia", 0)},
    "avg_age_by_plan": {("Postpaid", "30.0"), ("Prepaid", "32.0"), ("Control", None)},
    "avg_age_by_country_operator": {("Valdoria", "Vexa", "30.0"), ("Cordillán", "Telira", "32.0"), ("Marésia", "Kom", None)},
    "customers_by_operator": {("Vexa", 1), ("Telira", 1), ("Kom", 0)},
    "customers_by_credit_segment": {("Medium", 1), ("High", 1), ("Low", 0)},
    "device_brand_popularity": {("Orbis", 1), ("Lumo", 1)},
    "device_brand_by_country_operator": {("Valdoria", "Vexa", "Orbis", 1), ("Cordillán", "Telira", "Lumo", 1), ("Marésia", "Kom", "Orbis", 0)},
    "device_brand_by_plan": {("Postpaid", "Orbis", 1), ("Prepaid", "Lumo", 1), ("Control", "Orbis", 0)},
    "service_popularity": {("Sms", 1), ("Data", 1)},
    "top_service_combinations": {("Sms, Data", 1), ("Data, Sms", 0)},
    "pct_with_payment_issues": {("100.00",)},
    "customers_with_pending_payments": {(1,)},
    "credit_score_vs_problem_payments": {(0.0, "1.00"), (600.0, "1.00")},
    "new_customers_by_month": {("2023-01", 2)},
    "new_customers_by_month_operator": {("2023-01", "Telira", 1), ("2023-01", "Vexa", 1)},
    "customer_status_share": {("Active", "50.00"), ("Suspended", "50.00")},
    "top_service_combinations_by_revenue": {("Sms, Data", "90.03"), ("Data, Sms", "80.00")},
    "mean_median_revenue": {("Postpaid", "Vexa", "30.01", "30.01"), ("Prepaid", "Telira", "0.00", "0.00"), ("Control", "Kom", "40.00", "40.00")},
}


@pytest.mark.parametrize("name", insights.STATEMENTS)
def test_answers(gold, name):
    rows = [tuple(str(v) if isinstance(v, Decimal) else v for v in r) for r in insights.STATEMENTS[name](gold).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == ANSWERS[name]


def test_payment_grain_tables(gold):
    """Three payments, two and none: six joined rows, five of them with services."""
    full = gold.silver.full.collect()
    assert len(full) == gold.customer_summary.count() == 6 and gold.services_summary.count() == 5
    paid = {(r["cleaned_record_uuid"], r["payment_date"], r["payment_status"], None if r["payment_amount"] is None else str(r["payment_amount"]), r["services_list"]) for r in full}
    assert paid == {
        ("u1", dt.date(2024, 1, 1), "Paid", "10.01", "Sms, Data"),
        ("u1", dt.date(2024, 2, 1), "Late", "20.00", "Sms, Data"),
        ("u1", None, "Pending", "0.00", "Sms, Data"),
        ("u2", dt.date(2024, 3, 1), "Failed", "40.00", "Data, Sms"),
        ("u2", None, None, "0.00", "Data, Sms"),
        ("u3", None, None, None, None),
    }


def test_a_hot_key_is_joined_in_parts(spark):
    rows = spark.createDataFrame([("hot", i) for i in range(50)] + [("cold", 0), ("lone", 0), (None, 1)], "k string, n long")
    facts = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("cold", "c"), ("other", "d")], "k string, fact string")
    joined = spread_join(rows, facts, "k", most=4)
    assert sorted(map(str, joined.collect())) == sorted(map(str, rows.join(facts, "k", "left").collect()))


def test_summaries_of_several_statements_are_built_once(spark, gold, tmp_path):
    report = store_insights(TableStore(spark, str(tmp_path)), own := Gold(gold.silver))
    assert {r.statement_name for r in report.collect()} == set(insights.STATEMENTS)
    for name in ("revenue_summary", "payment_behavior", "acquisition_trends"):
        stored = getattr(own, name)
        assert all(f"{tmp_path}/working/{name}/" in file for file in stored.inputFiles())
        assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, getattr(gold, name).collect()))
