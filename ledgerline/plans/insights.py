"""The 23 business statements over the gold tables.

Rounded ratios are computed exactly (integer arithmetic, halves away from zero). Top-k statements
break ties explicitly so the kept rows are deterministic.

Statements over the customer and services summaries keep those tables' payment grain: a record
row appears there once per payment of its key, so sums and means are weighted by payments. They
are evaluated on the weighted record rows (``Gold.weighted``): distinct counts read the record
rows directly, since repeating a row does not change which values occur; sums and means multiply
each row by its weight; the summary-to-revenue joins, which pair every summary row of a key with
every revenue row of that key, become per-row products of the key's row count, weight and revenue.
No payment-grain rows are generated, joined or shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.numbers import MONEY_SUM, cents, cents_to_money, rounded_mean, rounded_ratio
from ledgerline.operators.nested import split_and_unnest
from ledgerline.plans.gold import Gold
from ledgerline.plans.silver import KEY

BUSINESS_STATUSES = ("Active", "Suspended", "Inactive")


def _distinct_customers(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count_distinct("cleaned_customer_id").alias("customer_count"))


def age_band(age: str = "cleaned_age"):
    a = F.col(age)
    return (
        F.when(a < 18, "Under 18")
        .when(a.between(18, 30), "18-30")
        .when(a.between(31, 50), "31-50")
        .when(a > 50, "Over 50")
    )


def arpu_by_plan(g: Gold) -> DataFrame:
    """Mean revenue per user for each plan; NULL-id records count with an arpu of 0.00."""
    agg = g.revenue_summary.groupBy("cleaned_plan_type").agg(
        F.sum(F.col("arpu")).alias("s"), F.count("*").alias("n")
    )
    return agg.select("cleaned_plan_type", rounded_mean(F.col("s"), F.col("n"), 2, MONEY_SUM, 2).alias("avg_arpu"))


def revenue_by_country(g: Gold) -> DataFrame:
    """Total revenue per country, largest first."""
    agg = g.revenue_summary.groupBy("cleaned_country").agg(F.sum("total_revenue").cast(MONEY_SUM).alias("total_revenue"))
    return agg.orderBy(F.desc("total_revenue"))


def _summary_revenue_rows(g: Gold) -> DataFrame:
    """Each record row's share of the revenue-to-summary join: key rows x weight x key revenue
    (times the version's copies).

    Joining a key's revenue rows (summing to rows x revenue) to its summary rows (rows x weight
    of them) counts the key's revenue rows x weight times per summary row of the record.
    """
    w = g.weighted
    share = (F.col("key_rows") * F.col("weight") * F.col("copies") * F.col("key_revenue")).cast("decimal(38,2)")
    return w.select(
        F.col("cleaned_country").alias("country"),
        F.col("cleaned_operator").alias("operator"),
        F.col("cleaned_age").alias("age"),
        "key_services",
        share.alias("total_revenue"),
    )


def _segment_revenue(rows: DataFrame, by, name: str) -> DataFrame:
    agg = rows.groupBy(by.alias(name)).agg(F.sum("total_revenue").cast(MONEY_SUM).alias("total_revenue"))
    return agg.orderBy(F.desc("total_revenue"))


def segment_revenue_by_country(g: Gold) -> DataFrame:
    """Revenue per country after the payment-grain join (revenue counted once per summary row)."""
    return _segment_revenue(_summary_revenue_rows(g), F.col("country"), "country")


def segment_revenue_by_age_group(g: Gold) -> DataFrame:
    """Revenue per age band after the payment-grain join; rows without an age left out."""
    rows = _summary_revenue_rows(g).filter(F.col("age").isNotNull())
    return _segment_revenue(rows, age_band("age"), "age_group")


def segment_revenue_by_operator(g: Gold) -> DataFrame:
    """Revenue per operator after the payment-grain join."""
    return _segment_revenue(_summary_revenue_rows(g), F.col("operator"), "operator")


def customers_by_country(g: Gold) -> DataFrame:
    """Distinct customer ids per country, largest first."""
    return _distinct_customers(g.silver.cleaned, "cleaned_country").orderBy(F.desc("customer_count"))


def _avg_age(g: Gold, *keys: str) -> DataFrame:
    age = F.col("cleaned_age")
    agg = g.weighted.groupBy(*keys).agg(
        F.sum(age * F.col("weight") * F.col("copies")).alias("s"),
        F.sum(F.when(age.isNotNull(), F.col("weight") * F.col("copies"))).alias("n"),
    )
    return agg.select(*keys, rounded_mean(F.col("s"), F.col("n"), 1, "decimal(10,1)").alias("avg_age"))


def avg_age_by_plan(g: Gold) -> DataFrame:
    """Mean age per plan over the payment-grain summary (records weigh by their payments)."""
    return _avg_age(g, "cleaned_plan_type")


def avg_age_by_country_operator(g: Gold) -> DataFrame:
    """Mean age per country and operator over the payment-grain summary."""
    return _avg_age(g, "cleaned_country", "cleaned_operator")


def customers_by_operator(g: Gold) -> DataFrame:
    """Distinct customer ids per operator."""
    return _distinct_customers(g.silver.cleaned, "cleaned_operator")


def credit_segment(score: str = "cleaned_credit_score"):
    s = F.col(score)
    return F.when(s < 300, "Low").when(s.between(300, 600), "Medium").otherwise("High")


def customers_by_credit_segment(g: Gold) -> DataFrame:
    """Distinct customer ids per credit band: Low (< 300), Medium (300-600), High."""
    df = g.silver.cleaned.withColumn("credit_score_segment", credit_segment())
    return _distinct_customers(df, "credit_score_segment")


def device_brand_popularity(g: Gold) -> DataFrame:
    """Distinct customer ids per device brand, most popular first."""
    return _distinct_customers(g.silver.cleaned, "cleaned_device_brand").orderBy(F.desc("customer_count"))


def device_brand_by_country_operator(g: Gold) -> DataFrame:
    """Distinct customer ids per country, operator and brand, all rows, largest first."""
    return _distinct_customers(
        g.silver.cleaned, "cleaned_country", "cleaned_operator", "cleaned_device_brand"
    ).orderBy(F.desc("customer_count"))


def device_brand_by_plan(g: Gold) -> DataFrame:
    """Distinct customer ids per plan and device brand, largest first."""
    return _distinct_customers(g.silver.cleaned, "cleaned_plan_type", "cleaned_device_brand").orderBy(
        F.desc("customer_count")
    )


def service_popularity(g: Gold) -> DataFrame:
    """Distinct customer ids per service named in the service lists, most popular first."""
    listed = g.weighted.filter(F.col("key_services").isNotNull())
    pieces = split_and_unnest(listed, "key_services", "service", keep=("cleaned_customer_id",))
    return _distinct_customers(pieces, "service").orderBy(F.desc("customer_count"))


def top_service_combinations(g: Gold, k: int = 5) -> DataFrame:
    """The k service lists held by the most distinct customer ids (order inside a list matters)."""
    listed = g.weighted.filter(F.col("key_services").isNotNull()).withColumnRenamed("key_services", "services_list")
    counts = _distinct_customers(listed, "services_list")
    return counts.orderBy(F.desc("customer_count"), F.asc("services_list")).limit(k)


def pct_with_payment_issues(g: Gold) -> DataFrame:
    """Percentage of records with payments that have a late or failed payment."""
    agg = g.payment_behavior.agg(
        F.count_distinct(F.when(F.col("problem_payments") > 0, F.col(KEY))).alias("issues"),
        F.count_distinct(KEY).alias("n"),
    )
    return agg.select(rounded_ratio(F.col("issues") * 100, F.col("n"), 2, "decimal(5,2)").alias("pct_with_payment_issues"))


def customers_with_pending_payments(g: Gold) -> DataFrame:
    """Number of records with at least one pending payment."""
    return g.payment_behavior.agg(F.count_if(F.col("pending_payments") > 0).alias("customers_with_pending_payments"))


def credit_score_vs_problem_payments(g: Gold, k: int = 10) -> DataFrame:
    """Mean problem payments per exact credit score over the payment-weighted join; k lowest scores.

    A key with payments contributes its problem count once per summary row, i.e. with each of
    its record rows' weight.
    """
    paying = g.weighted.filter(F.col("key_payments") > 0)
    agg = paying.groupBy("cleaned_credit_score").agg(
        F.sum(F.col("key_problems") * F.col("weight") * F.col("copies")).alias("s"),
        F.sum(F.col("weight") * F.col("copies")).alias("n"),
    )
    out = agg.select(
        "cleaned_credit_score", rounded_mean(F.col("s"), F.col("n"), 2, "decimal(20,2)").alias("avg_problem_payments")
    )
    return out.orderBy(F.asc_nulls_last("cleaned_credit_score")).limit(k)


def _monthly_totals(g: Gold, *keys: str) -> DataFrame:
    return g.acquisition_trends.groupBy(*keys).agg(F.sum("new_customers").cast("long").alias("total_new_customers"))


def new_customers_by_month(g: Gold, k: int = 10) -> DataFrame:
    """New records per registration month, the k earliest months."""
    return _monthly_totals(g, "registration_month").orderBy("registration_month").limit(k)


def new_customers_by_month_operator(g: Gold, k: int = 10) -> DataFrame:
    """New records per month and operator: the first k rows by month, then operator (NULL last)."""
    totals = _monthly_totals(g, "registration_month", "cleaned_operator")
    return totals.orderBy(F.asc("registration_month"), F.asc_nulls_last("cleaned_operator")).limit(k)


def customer_status_share(g: Gold) -> DataFrame:
    """Percentage of distinct records in each business status (Active, Suspended, Inactive).

    The grand total is a window over the whole result, which has at most three rows.
    """
    kept = g.silver.cleaned.filter(F.col("cleaned_status").isin(*BUSINESS_STATUSES))
    per_status = kept.groupBy("cleaned_status").agg(F.count_distinct(KEY).alias("n"))
    joined = per_status.withColumn("total", F.sum("n").over(Window.partitionBy()))
    return joined.select(
        "cleaned_status", rounded_ratio(F.col("n") * 100, F.col("total"), 2, "decimal(5,2)").alias("pct_customers")
    )


def top_service_combinations_by_revenue(g: Gold, k: int = 10) -> DataFrame:
    """The k service lists with the most revenue over the payment-grain inner join."""
    rows = _summary_revenue_rows(g).filter(F.col("key_services").isNotNull())
    agg = rows.groupBy(F.col("key_services").alias("services_list")).agg(
        F.sum("total_revenue").cast(MONEY_SUM).alias("total_revenue")
    )
    return agg.orderBy(F.desc("total_revenue"), F.asc("services_list")).limit(k)


def mean_median_revenue(g: Gold) -> DataFrame:
    """Exact mean and interpolated median of all-time revenue per record, per plan and operator.

    The median is exact: values are whole cents, so each group's distinct cent values are first
    counted in a distributed aggregate, and the weighted percentile then runs over those
    (value, count) pairs only, which bounds the state of a large group by its distinct values.
    """
    keys = ("cleaned_plan_type", "cleaned_operator")
    rev = g.revenue_summary.select(*keys, cents("total_revenue").alias("c"))
    per_value = rev.groupBy(*keys, "c").agg(F.count("*").alias("w"))
    agg = per_value.groupBy(*keys).agg(
        F.sum(F.col("c") * F.col("w")).alias("s"),
        F.sum("w").alias("n"),
        F.percentile(F.col("c"), F.lit(0.5), F.col("w")).alias("median_c"),
    )
    # The median of whole cents is a whole or half cent, exact in a double: doubling it gives an
    # integer, and rounding half away from zero is then an exact integer division by 2.
    median_c = rounded_ratio(F.round(F.col("median_c") * 2).cast("long"), F.lit(2), 0, "decimal(38,0)")
    mean_c = rounded_ratio(F.col("s"), F.col("n"), 0, "decimal(38,0)")
    return agg.select(
        *keys,
        cents_to_money(mean_c).alias("mean_revenue"),
        cents_to_money(median_c).alias("median_revenue"),
    )


STATEMENTS = {
    "arpu_by_plan": arpu_by_plan,
    "revenue_by_country": revenue_by_country,
    "segment_revenue_by_country": segment_revenue_by_country,
    "segment_revenue_by_age_group": segment_revenue_by_age_group,
    "segment_revenue_by_operator": segment_revenue_by_operator,
    "customers_by_country": customers_by_country,
    "avg_age_by_plan": avg_age_by_plan,
    "avg_age_by_country_operator": avg_age_by_country_operator,
    "customers_by_operator": customers_by_operator,
    "customers_by_credit_segment": customers_by_credit_segment,
    "device_brand_popularity": device_brand_popularity,
    "device_brand_by_country_operator": device_brand_by_country_operator,
    "device_brand_by_plan": device_brand_by_plan,
    "service_popularity": service_popularity,
    "top_service_combinations": top_service_combinations,
    "pct_with_payment_issues": pct_with_payment_issues,
    "customers_with_pending_payments": customers_with_pending_payments,
    "credit_score_vs_problem_payments": credit_score_vs_problem_payments,
    "new_customers_by_month": new_customers_by_month,
    "new_customers_by_month_operator": new_customers_by_month_operator,
    "customer_status_share": customer_status_share,
    "top_service_combinations_by_revenue": top_service_combinations_by_revenue,
    "mean_median_revenue": mean_median_revenue,
}
