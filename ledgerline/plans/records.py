"""Record-grain tables: de-duplication with quarantine, the customer 360 view and reports on it.

The silver table keeps every bronze row, so a record key can carry exact copies or conflicting
versions. ``dedupe_outcomes`` collapses copies and sets aside conflicting keys; ``customer_360``
then gives one row per uniquely identified record with its services and payment summary.

Copies are collapsed first: those of frequent keys before they travel (a map-side-combined aggregation over
all columns), those of the others where the rows of their key meet. So per-key work sees a key's few versions; the payment summary of a single version is
computed inside the row with array functions, so no payment rows are generated or shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import year_month
from ledgerline.functions.numbers import MONEY_SUM, rounded_ratio
from ledgerline.plans.insights import age_band
from ledgerline.plans.params import RunParams
from ledgerline.plans.silver import KEY, SILVER_COLUMNS, Parts, by_frequency, payment_summary_columns, version_counts, with_row_service_list

CUSTOMER_360_ATTRIBUTES = (
    "cleaned_record_uuid",
    "cleaned_customer_id",
    "cleaned_country",
    "cleaned_city",
    "cleaned_operator",
    "cleaned_plan_type",
    "cleaned_status",
    "cleaned_age",
    "cleaned_credit_score",
    "cleaned_device_brand",
    "cleaned_registration_date",
    "cleaned_monthly_data_gb",
    "cleaned_monthly_bill_usd",
    "cleaned_data_usage_current_month",
    "cleaned_credit_limit",
)


def versions(cleaned: DataFrame | Parts) -> DataFrame:
    """Distinct versions (all 23 columns equal, NULL equal to NULL) with ``copies`` per version and
    ``key_copies`` / ``key_versions`` per record key."""
    by_key = Window.partitionBy(KEY)
    counts = {"key_copies": F.sum("copies").over(by_key), "key_versions": F.count("*").over(by_key)}
    usual, frequent = (version_counts(part).withColumns(counts) for part in by_frequency(cleaned))
    return usual.unionAll(frequent)


def dedupe_outcomes(cleaned: DataFrame) -> DataFrame:
    """One row per record key: copies, distinct versions and 'kept' or 'quarantined'."""
    per_key = version_counts(cleaned).groupBy(KEY).agg(F.sum("copies").alias("copies"), F.count("*").alias("versions"))
    return per_key.withColumn("outcome", F.when(F.col("versions") == 1, "kept").otherwise("quarantined"))


def deduplicated(cleaned: DataFrame | Parts) -> DataFrame:
    """The single version of every kept key: a silver table with a unique key."""
    return versions(cleaned).filter(F.col("key_versions") == 1).select(*SILVER_COLUMNS)


def quarantined(cleaned: DataFrame | Parts) -> DataFrame:
    """Every version of every key whose versions disagree, with how often each occurred."""
    return versions(cleaned).filter(F.col("key_versions") > 1).select(*SILVER_COLUMNS, "copies")


PAYMENT_SUMMARY_COLUMNS = ("payments", "pending_payments", "problem_payments", "total_paid", "last_payment")


def summarized(cleaned: DataFrame, params: RunParams, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each cleaned row's attributes, its service list and its payment summary, and the columns ``keep``."""
    rows = payment_summary_columns(with_row_service_list(cleaned), "payment_history", params)
    return rows.select(*CUSTOMER_360_ATTRIBUTES, F.col("__row_services").alias("services_list"), *PAYMENT_SUMMARY_COLUMNS, *keep)


def customer_360(cleaned: DataFrame | Parts, params: RunParams) -> DataFrame:
    """One row per kept record key: attributes, its service list and its payment summary."""
    return summarized(deduplicated(cleaned), params)


def revenue_cube(c360: DataFrame) -> DataFrame:
    """Records, customers and revenue for every way to group by country, operator and plan, in one aggregation.

    ``grouped_by`` names the columns in use, which tells a subtotal from a group without a value.
    """
    columns = {"country": "cleaned_country", "operator": "cleaned_operator", "plan": "cleaned_plan_type"}
    used = F.concat_ws(", ", *(F.when(F.grouping(c) == 0, F.lit(name)) for name, c in columns.items()))
    cube = c360.cube(*columns.values()).agg(
        used.alias("grouped_by"),
        F.count("*").alias("records"),
        F.count_distinct("cleaned_customer_id").alias("customers"),
        F.sum("total_paid").cast(MONEY_SUM).alias("total_revenue"),
    )
    return cube.select("grouped_by", *columns.values(), "records", "customers", "total_revenue")


def segment_revenue_record_grain(c360: DataFrame) -> DataFrame:
    """Revenue by country, operator and age band, each record counted once.

    The three groupings are produced from one scan by unpivoting each record into its three
    (segment_type, segment_value) pairs before a single aggregation.
    """
    segments = F.array(
        F.struct(F.lit("country").alias("t"), F.col("cleaned_country").alias("v")),
        F.struct(F.lit("operator").alias("t"), F.col("cleaned_operator").alias("v")),
        F.struct(F.lit("age_group").alias("t"), age_band("cleaned_age").alias("v")),
    )
    rows = c360.select(F.inline(segments), "total_paid", "cleaned_age")
    rows = rows.filter((F.col("t") != "age_group") | F.col("cleaned_age").isNotNull())
    return rows.groupBy(F.col("t").alias("segment_type"), F.col("v").alias("segment_value")).agg(
        F.sum("total_paid").cast(MONEY_SUM).alias("total_revenue")
    )


def revenue_by_payment_month(payments: DataFrame) -> DataFrame:
    """Payment counts and amounts per payment month and status (dated payments only)."""
    dated = payments.filter(F.col("payment_date").isNotNull())
    return dated.groupBy(year_month("payment_date").alias("payment_month"), "payment_status").agg(
        F.count("*").alias("payments"), F.sum("payment_amount").cast(MONEY_SUM).alias("amount")
    )


def cohort_payment_issue_rate(c360: DataFrame) -> DataFrame:
    """Per registration-month cohort: records, records with payments, with issues, and the issue rate."""
    dated = c360.filter(F.col("cleaned_registration_date").isNotNull())
    agg = dated.groupBy(year_month("cleaned_registration_date").alias("registration_month")).agg(
        F.count("*").alias("records"),
        F.count_if(F.col("payments") > 0).alias("with_payments"),
        F.count_if(F.col("problem_payments") > 0).alias("with_issues"),
    )
    return agg.withColumn(
        "issue_pct", rounded_ratio(F.col("with_issues") * 100, F.col("with_payments"), 2, "decimal(5,2)")
    )


def operator_share_by_country(c360: DataFrame) -> DataFrame:
    """Each operator's share of a country's records; the country totals come from the small pair counts."""
    pairs = c360.groupBy("cleaned_country", "cleaned_operator").agg(F.count("*").alias("records"))
    total = F.sum("records").over(Window.partitionBy("cleaned_country"))
    return pairs.withColumn(
        "share_pct", rounded_ratio(F.col("records") * 100, total, 2, "decimal(5,2)")
    )
