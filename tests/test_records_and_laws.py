"""Laws of the pipeline and brute-force checks of the jobs that have no SQL statement."""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerline.operators.quality import KeyCheckFailed
from ledgerline.plans import refresh as R
from ledgerline.plans.gold import Gold
from ledgerline.plans.silver import Silver
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import RAW_COLUMNS, load_lookups


def _raw_rows(spark, rows):
    """Bronze rows made up for the tests: dicts of column -> text, other columns NULL."""
    full = [tuple(r.get(c) for c in RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in RAW_COLUMNS))


UNIQUE_ROWS = [
    {"record_uuid": "a", "customer_id": "1", "country": "val", "city": "ostravell", "operator": "vx", "plan_type": "pre",
     "age": "30", "credit_score": "250", "registration_date": "2024-01-05", "contracted_services": '["sms", "data"]',
     "payment_history": '[{"date": "2024-02-01", "status": "paid", "amount": 10.005},'
                        ' {"date": "2024-03-01", "status": "LATE", "amount": "5"}]'},
    {"record_uuid": "b", "customer_id": "2", "country": "mr", "operator": "tel", "plan_type": "post", "age": "55",
     "credit_score": "700", "registration_date": "2024-01-20", "payment_history": "[]", "contracted_services": "[]"},
    {"record_uuid": "c", "customer_id": "", "country": "cd", "city": "campina", "plan_type": "flx", "age": "17",
     "registration_date": "2024-02-02", "contracted_services": '["voice"]',
     "payment_history": '[{"date": "2024-02-10", "status": " pending ", "amount": 7}]'},
    {"record_uuid": "invalid-uuid-9", "customer_id": "3"},
]


def test_joined_table_rows_equal_weights(spark, data_dir, params):
    s = Silver(spark.read.parquet(f"{data_dir}/odd/raw_customers.parquet"), load_lookups(spark, f"{data_dir}/odd"), params)
    assert s.full.count() == s.weighted.agg(F.sum(F.col("weight") * F.col("copies"))).first()[0]
    assert s.cleaned.count() == s.weighted.agg(F.sum("copies")).first()[0]


def test_revenue_totals_agree_on_unique_keys(spark, data_dir, params):
    s = Silver(_raw_rows(spark, UNIQUE_ROWS), load_lookups(spark, f"{data_dir}/sf0.001"), params)
    g = Gold(s)
    paid = s.payments.agg(F.sum("payment_amount")).first()[0]
    assert g.revenue_summary.agg(F.sum("total_revenue")).first()[0] == paid == Decimal("22.01")
    assert g.payment_behavior.agg(F.sum("total_paid")).first()[0] == paid
    assert s.full.count() == 4
    assert g.revenue_summary.count() == s.cleaned.count() == 3
    assert g.customer_distribution_location.agg(F.sum("customer_count")).first()[0] == 3


def test_silver_refresh_checks_the_key_before_writing(spark, data_dir, params, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    lookups = load_lookups(spark, f"{data_dir}/sf0.001")
    good = Silver(_raw_rows(spark, UNIQUE_ROWS), lookups, params)
    first = {r.table_name: r.row_count for r in R.refresh_silver(store, good).collect()}
    assert first == {"silver_cleaned_customers": 3, "silver_exploded_payment_history": 3,
                     "silver_services_list": 2, "silver_customers_full": 4}
    before = sorted(store.read("silver", "silver_customers_full").collect())
    again = {r.table_name: r.row_count for r in R.refresh_silver(store, good).collect()}
    assert again == first
    assert sorted(store.read("silver", "silver_customers_full").collect()) == before
    repeated = Silver(_raw_rows(spark, UNIQUE_ROWS + UNIQUE_ROWS[:1]), lookups, params)
    with pytest.raises(KeyCheckFailed):
        R.refresh_silver(store, repeated)
    assert sorted(store.read("silver", "silver_customers_full").collect()) == before


def _union_find_components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = {}
    for node, link in pairs:
        by_link.setdefault(link, []).append(node)
    for members in by_link.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_entity_resolution_matches_union_find(spark, jobs, data_dir):
    folder = f"{data_dir}/odd"
    got = {r[0]: (r[1], r[2]) for r in jobs.customer_entity_resolution(spark, folder).collect()}
    raw = spark.read.parquet(f"{folder}/raw_customers.parquet").toPandas()
    raw = raw[raw.record_uuid.notna() & (raw.record_uuid != "") & ~raw.record_uuid.fillna("").str.startswith("invalid-uuid")]
    pairs = []
    for r in raw.itertuples():
        cid = (r.customer_id or "").strip()
        if cid.lstrip("+-").isdigit() and -(2**31) <= int(cid) < 2**31:
            pairs.append((r.record_uuid, f"id:{int(cid)}"))
        email = (r.email or "").strip(" ")
        if email:
            pairs.append((r.record_uuid, f"email:{email.lower()}"))
        digits = "".join(ch for ch in (r.phone_number or "") if ch.isdigit() and ch.isascii())
        if len(digits) >= 7:
            pairs.append((r.record_uuid, f"phone:{digits}"))
    expected = _union_find_components(pairs, set(raw.record_uuid))
    assert got == expected


def test_segments_are_a_nearest_centroid_fixed_point(spark, jobs, data_dir):
    folder = f"{data_dir}/sf0.001"
    seg = jobs.customer_segments(spark, folder).toPandas()
    c360 = jobs.customer_360(spark, folder).toPandas()
    cols = ["cleaned_monthly_data_gb", "cleaned_monthly_bill_usd", "cleaned_credit_limit",
            "cleaned_data_usage_current_month", "cleaned_credit_score"]
    df = c360.merge(seg, on="cleaned_record_uuid")
    assert len(df) == len(c360) == len(seg)
    z = (df[cols] - df[cols].mean()) / df[cols].std(ddof=0).replace(0, 1)
    z["segment"] = df["segment"]
    assert sorted(z.segment.unique()) == [0, 1, 2, 3, 4]
    centroids = z.groupby("segment")[cols].mean()
    for _, row in z.iterrows():
        d = ((centroids - row[cols].astype(float)) ** 2).sum(axis=1)
        assert d[row.segment] <= d.min() * (1 + 1e-9) + 1e-12


def _auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l]
    neg = [s for l, s in zip(labels, scores) if not l]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_payment_problem_model_beats_credit_score(spark, jobs, data_dir):
    folder = f"{data_dir}/sf0.01"
    out = jobs.payment_problem_model(spark, folder).toPandas()
    c360 = jobs.customer_360(spark, folder).toPandas()
    df = out.merge(c360, on="cleaned_record_uuid")
    test = df[df.in_test]
    assert abs(len(test) / len(df) - 0.2) <= 0.01
    assert out.problem_probability.between(0, 1).all()
    model_auc = _auc(test.has_problem, test.problem_probability)
    baseline = _auc(test.has_problem, -test.cleaned_credit_score)
    assert model_auc >= baseline - 0.02
    assert abs(test.problem_probability.mean() - test.has_problem.mean()) <= 0.05


def test_churn_model_beats_usage(spark, jobs, data_dir):
    folder = f"{data_dir}/sf0.01"
    out = jobs.churn_status_model(spark, folder).toPandas()
    c360 = jobs.customer_360(spark, folder).toPandas()
    df = out.merge(c360, on="cleaned_record_uuid")
    test = df[df.in_test]
    assert abs(len(test) / len(df) - 0.2) <= 0.01
    model_auc = _auc(test.churned, test.churn_probability)
    baseline = _auc(test.churned, -test.cleaned_monthly_data_gb)
    assert model_auc >= baseline - 0.02
    assert abs(test.churn_probability.mean() - test.churned.mean()) <= 0.05


def test_estimates_within_bounds(spark, jobs, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = {r[0]: r[1] for r in jobs.customers_by_country(spark, folder).collect()}
    approx = {r[0]: r[1] for r in jobs.approx_customers_by_country(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v + 2 and (v != 0 or approx[k] == 0)
    rev = jobs.gold_revenue_summary(spark, folder).toPandas()
    for r in jobs.approx_revenue_quantiles(spark, folder).collect():
        values = sorted(float(x) for x in rev[rev.cleaned_plan_type.eq(r[0]) if r[0] is not None
                                              else rev.cleaned_plan_type.isna()].total_revenue)
        n = len(values)
        for q, est in zip((0.25, 0.5, 0.75), r[1:]):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1
    models = jobs.silver_cleaned_customers(spark, folder).groupBy("cleaned_device_model").count().toPandas()
    n = models["count"].sum()
    got = {r[0]: r[1] for r in jobs.approx_top_device_models(spark, folder).collect()}
    must = set(models[models["count"] >= 0.02 * n].cleaned_device_model)
    may = set(models[models["count"] >= 0.015 * n].cleaned_device_model)
    assert must <= set(got) <= may
    exact_counts = dict(zip(models.cleaned_device_model, models["count"]))
    assert all(abs(got[m] - exact_counts[m]) <= 0.005 * n for m in got)


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_mapping_suggestions_match_brute_force(spark, jobs, data_dir):
    folder = f"{data_dir}/sf0.01"
    unknown = jobs.unmapped_category_values(spark, folder).toPandas()
    from ledgerline.plans.audits import standard_values

    std = standard_values(load_lookups(spark, folder)).toPandas()
    expected = {}
    for r in unknown.itertuples():
        cands = sorted((_levenshtein(r.value, s), s) for s in std[std.column_name == r.column_name].value)
        if cands and cands[0][0] <= 2:
            expected[(r.column_name, r.value)] = (cands[0][1], cands[0][0], r.rows)
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in jobs.suggest_mapping_candidates(spark, folder).collect()}
    assert got == expected


def test_dedupe_outcomes_match_pandas(spark, jobs, data_dir):
    folder = f"{data_dir}/odd"
    cleaned = jobs.silver_cleaned_customers(spark, folder).toPandas().astype(str)
    copies = cleaned.groupby("cleaned_record_uuid").size()
    versions = cleaned.drop_duplicates().groupby("cleaned_record_uuid").size()
    got = jobs.dedupe_quarantine_records(spark, folder).toPandas().set_index("cleaned_record_uuid")
    assert (got.copies == copies.reindex(got.index)).all()
    assert (got.versions == versions.reindex(got.index)).all()
    assert set(got[got.outcome == "kept"].index) == set(versions[versions == 1].index)
    c360 = jobs.customer_360(spark, folder).toPandas()
    assert set(c360.cleaned_record_uuid) == set(versions[versions == 1].index)


def test_share_reports_sum_to_hundred(spark, jobs, data_dir):
    folder = f"{data_dir}/sf0.01"
    shares = jobs.operator_share_by_country(spark, folder).toPandas()
    for _, g in shares.groupby(shares.cleaned_country.fillna("<null>")):
        assert math.isclose(float(sum(g.share_pct)), 100.0, abs_tol=0.01 * len(g))
    seg = jobs.segment_revenue_record_grain(spark, folder).toPandas()
    assert seg[seg.segment_type == "country"].total_revenue.sum() == seg[seg.segment_type == "operator"].total_revenue.sum()


def test_record_grain_reports_over_customer_360(spark, jobs, data_dir):
    folder = f"{data_dir}/odd"
    c360 = jobs.customer_360(spark, folder).toPandas()
    cohort = jobs.cohort_payment_issue_rate(spark, folder).toPandas()
    dated = c360[c360.cleaned_registration_date.notna()]
    assert cohort.records.sum() == len(dated)
    assert cohort.with_payments.sum() == (dated.payments > 0).sum()
    months = jobs.revenue_by_payment_month(spark, folder).toPandas()
    pay = jobs.silver_exploded_payment_history(spark, folder).toPandas()
    assert months.payments.sum() == pay.payment_date.notna().sum()
    assert pd.Series(months.amount).sum() == pay[pay.payment_date.notna()].payment_amount.sum()
