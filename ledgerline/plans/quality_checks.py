"""The pipeline's data-quality assertions, applied to its own tables.

The suite holds 17 not-null rules and one uniqueness rule over the silver and gold tables. Some
of them are not guaranteed by the cleaning rules (a payment date, an operator, a country or a
city can be NULL), so the report shows real failures rather than hiding them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.operators.quality import Rule, null_counts, primary_key_check, repeated_values
from ledgerline.plans.gold import Gold
from ledgerline.plans.silver import KEY, Silver
from ledgerline.sources.tables import LOOKUP_COLUMNS, LOOKUP_NAMES, RAW_COLUMNS, Lookups

SUITE_RULES = (
    Rule("silver_cleaned_customers", KEY, "not_null"),
    Rule("silver_cleaned_customers", KEY, "unique"),
    Rule("silver_exploded_payment_history", KEY, "not_null"),
    Rule("silver_exploded_payment_history", "payment_date", "not_null"),
    Rule("silver_exploded_payment_history", "payment_amount", "not_null"),
    Rule("silver_services_list", KEY, "not_null"),
    Rule("silver_services_list", "services_list", "not_null"),
    Rule("gold_customer_summary", KEY, "not_null"),
    Rule("gold_services_summary", KEY, "not_null"),
    Rule("gold_revenue_summary", KEY, "not_null"),
    Rule("gold_revenue_summary", "total_revenue", "not_null"),
    Rule("gold_payment_behavior", KEY, "not_null"),
    Rule("gold_acquisition_trends", "cleaned_operator", "not_null"),
    Rule("gold_acquisition_trends", "new_customers", "not_null"),
    Rule("gold_acquisition_trends", "registration_month", "not_null"),
    Rule("gold_customer_distribution_location", "cleaned_country", "not_null"),
    Rule("gold_customer_distribution_location", "cleaned_city", "not_null"),
    Rule("gold_customer_distribution_location", "customer_count", "not_null"),
)


def suite_tables(gold: Gold) -> dict[str, DataFrame]:
    s = gold.silver
    return {
        "silver_cleaned_customers": s.cleaned,
        "silver_exploded_payment_history": s.payments,
        "silver_services_list": s.services,
        "gold_customer_summary": gold.customer_summary,
        "gold_services_summary": gold.services_summary,
        "gold_revenue_summary": gold.revenue_summary,
        "gold_payment_behavior": gold.payment_behavior,
        "gold_acquisition_trends": gold.acquisition_trends,
        "gold_customer_distribution_location": gold.customer_distribution_location,
    }


def raw_null_counts(raw: DataFrame) -> DataFrame:
    """NULLs per bronze column, all 25 columns."""
    return null_counts(raw, RAW_COLUMNS)


def unique_checks(silver: Silver, lookups: Lookups) -> DataFrame:
    """Repeated values of the silver record key and of every lookup's key column."""
    out = repeated_values(silver.cleaned, "silver_cleaned_customers", KEY)
    for name in LOOKUP_NAMES:
        key = LOOKUP_COLUMNS[name][0]
        out = out.unionByName(repeated_values(lookups.tables[name], name, key))
    return out


def primary_key_checks(silver: Silver) -> DataFrame:
    """Primary-key verdicts for the bronze record key and the silver record key."""
    return primary_key_check(silver.raw, "raw_customers", "record_uuid").unionByName(
        primary_key_check(silver.cleaned, "silver_cleaned_customers", KEY)
    )

