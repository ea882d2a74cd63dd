"""The six gold tables.

Two of them, the customer and services summaries, keep the joined silver table's payment grain on
purpose: a record with n payments appears n times. Questions that sum or average over them are
therefore weighted by payments; distinct counts are not affected.

Those two are built (by generating a row per payment) only when they are asked for. Every other
table and every business question reads the cleaned record rows with per-key weights instead:
a sum over the payment-grain summaries is a weighted sum over record rows, so no payment-grain
rows are ever generated or shuffled for them.

Aggregations by record key run on version rows (copies collapsed map-side) partitioned by key. The month/operator and
country/city counts are distinct counts of record keys; the rows feeding them are de-duplicated
inside the key partitioning first, so only small partial counts cross the network.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import year_month
from ledgerline.functions.numbers import MONEY_SUM
from ledgerline.plans.params import RunParams
from ledgerline.plans.silver import KEY, Silver, payment_summary_columns, repeated, version_counts

SUMMARY_COLUMNS = (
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
)

REVENUE_KEYS = ("cleaned_record_uuid", "cleaned_customer_id", "cleaned_plan_type", "cleaned_operator", "cleaned_country")


def zero_money():
    return F.lit(Decimal("0.00"))


def customer_summary(weighted: DataFrame) -> DataFrame:
    """Customer attributes at the joined table's payment grain: each record row once per payment of its key."""
    return repeated(repeated(weighted, "copies"), "weight").select(*SUMMARY_COLUMNS)


def services_summary(weighted: DataFrame) -> DataFrame:
    """Record key, customer id and service list of every joined row that has a service list."""
    listed = weighted.filter(F.col("key_services").isNotNull())
    return repeated(repeated(listed, "copies"), "weight").select(KEY, "cleaned_customer_id", F.col("key_services").alias("services_list"))


def revenue_summary(weighted: DataFrame) -> DataFrame:
    """Revenue per record with its plan, operator and country.

    ``total_revenue`` sums every payment amount whatever its status; ``payments_count`` counts
    positive amounts; ``arpu`` divides by the distinct customer ids of the group, which, as the
    id is a group key, is the revenue itself or 0.00 for a NULL id.

    The groups are those of the joined silver table, where each of a group's record rows is
    paired with all payments of its key. The sums are therefore taken from the weighted record
    rows: rows in the group times the key's amount total (and positive-payment count), without
    generating a row per payment. The record key is a group key, so this groups inside the key
    partitioning with no exchange.
    """
    agg = weighted.groupBy(*REVENUE_KEYS).agg(
        F.sum("copies").alias("__n"),
        F.max("key_revenue").alias("__revenue"),
        F.max("key_positive").alias("__positive"),
    )
    total = (F.col("__n") * F.col("__revenue")).cast(MONEY_SUM)
    arpu = F.when(F.col("cleaned_customer_id").isNotNull(), total).otherwise(zero_money()).cast(MONEY_SUM)
    return agg.select(
        *REVENUE_KEYS,
        total.alias("total_revenue"),
        (F.col("__n") * F.col("__positive")).cast("long").alias("payments_count"),
        arpu.alias("arpu"),
    )


def payment_behavior(records: DataFrame, params: RunParams) -> DataFrame:
    """Pending and problem (late or failed) payment counts and the amount total per record key.

    Rows agreeing on key and payment history are collapsed first; each distinct history is
    summarised inside the row and multiplied by its copies, then summed per key (combining
    map-side). Keys without any payment are left out.
    """
    versions = version_counts(records, (KEY, "payment_history"))
    per_row = payment_summary_columns(versions, "payment_history", params)
    c = F.col("copies")
    per_key = per_row.groupBy(KEY).agg(
        F.sum(F.col("payments") * c).alias("__payments"),
        F.sum(F.col("pending_payments") * c).alias("pending_payments"),
        F.sum(F.col("problem_payments") * c).alias("problem_payments"),
        F.sum(F.col("total_paid") * c).cast(MONEY_SUM).alias("total_paid"),
    )
    return per_key.filter(F.col("__payments") > 0).drop("__payments")


def acquisition_trends(records: DataFrame) -> DataFrame:
    """Distinct record keys per registration month and operator, by month.

    Computed on the cleaned records: each record's rows in the joined table carry the same
    attributes, so the distinct keys per group are the same and the payment fan-out is skipped.
    """
    dated = records.filter(F.col("cleaned_registration_date").isNotNull()).select(
        year_month("cleaned_registration_date").alias("registration_month"), "cleaned_operator", KEY
    )
    counts = dated.groupBy("registration_month", "cleaned_operator").agg(F.count_distinct(KEY).alias("new_customers"))
    return counts.orderBy("registration_month")


def customer_distribution_location(records: DataFrame) -> DataFrame:
    """Distinct record keys per country and city, largest first (computed as in acquisition_trends)."""
    counts = records.groupBy("cleaned_country", "cleaned_city").agg(F.count_distinct(KEY).alias("customer_count"))
    return counts.orderBy(F.desc("customer_count"))


@dataclass
class Gold:
    """The gold tables of one run, derived lazily from its silver tables."""

    silver: Silver

    @cached_property
    def customer_summary(self) -> DataFrame:
        return customer_summary(self.silver.weighted)

    @cached_property
    def services_summary(self) -> DataFrame:
        return services_summary(self.silver.weighted)

    @cached_property
    def revenue_summary(self) -> DataFrame:
        return revenue_summary(self.silver.weighted)

    @cached_property
    def payment_behavior(self) -> DataFrame:
        return payment_behavior(self.silver.keyed, self.silver.params)

    @cached_property
    def weighted(self) -> DataFrame:
        """Record rows with their weight in the payment-grain summaries (see ``weighted_records``)."""
        return self.silver.weighted

    @cached_property
    def acquisition_trends(self) -> DataFrame:
        return acquisition_trends(self.silver.cleaned)

    @cached_property
    def customer_distribution_location(self) -> DataFrame:
        return customer_distribution_location(self.silver.cleaned)
