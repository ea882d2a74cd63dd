"""Profiling statements over the bronze records and the cleaned silver records.

The bronze profile is run before cleaning rules are decided (what dirt is there?), the silver
profile afterwards (did the cleaning work?). Each statement is a generic operator from
``ledgerline.operators.profiling`` applied to this schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import normalized_category, trim_spaces
from ledgerline.operators import profiling as P
from ledgerline.plans.silver import KEY, Silver

RAW = "raw_customers"
SILVER = "silver_cleaned_customers"

NORMALIZED_PROFILE_COLUMNS = ("operator", "country", "city", "plan_type", "status")
SILVER_FREQUENCY_COLUMNS = (
    "cleaned_operator",
    "cleaned_country",
    "cleaned_city",
    "cleaned_plan_type",
    "cleaned_device_brand",
    "cleaned_status",
)


def row_counts(s: Silver) -> DataFrame:
    return P.row_count(s.raw, RAW).unionByName(P.row_count(s.cleaned, SILVER))


def columns(spark: SparkSession, stored: DataFrame, s: Silver) -> DataFrame:
    """Columns of the bronze table as its files hold them (``stored``), and of the cleaned table."""
    return P.columns_profile(spark, stored, RAW).unionByName(P.columns_profile(spark, s.cleaned, SILVER))


def key_completeness(s: Silver) -> DataFrame:
    return P.key_completeness(s.raw, RAW, "record_uuid", "customer_id").unionByName(
        P.key_completeness(s.cleaned, SILVER, KEY, "cleaned_customer_id")
    )


def duplicate_keys(raw: DataFrame) -> DataFrame:
    return P.duplicate_values(raw, ["record_uuid", "customer_id"], include_null=True)


def normalized_frequencies(raw: DataFrame) -> DataFrame:
    return P.value_frequencies(raw, NORMALIZED_PROFILE_COLUMNS, normalized_category)


def value_frequencies(s: Silver) -> DataFrame:
    raw = P.unpivot_values(s.raw, ["device_brand"]).withColumn("table_name", F.lit(RAW))
    silver = P.unpivot_values(s.cleaned, SILVER_FREQUENCY_COLUMNS).withColumn("table_name", F.lit(SILVER))
    both = raw.unionByName(silver)
    counts = both.groupBy("table_name", "column_name", "value").agg(F.count("*").alias("count"))
    return counts.orderBy("table_name", "column_name", F.desc("count"))


def city_country_conflicts(s: Silver) -> DataFrame:
    raw = P.city_country_conflicts(s.raw, trim_spaces("city"), trim_spaces("country"), RAW)
    silver = P.city_country_conflicts(s.cleaned, F.col("cleaned_city"), F.col("cleaned_country"), SILVER)
    return raw.unionByName(silver).orderBy("table_name", "city_lc", F.desc("count"))


def malformed_dates(raw: DataFrame) -> DataFrame:
    return P.malformed_dates(raw, "record_uuid", "registration_date")


def missing_dates(s: Silver) -> DataFrame:
    return P.missing_values(s.cleaned, KEY, "cleaned_registration_date")


def future_dates(raw: DataFrame, as_of) -> DataFrame:
    return P.future_dates(raw, "record_uuid", "registration_date", as_of)


def non_integer_ages(raw: DataFrame) -> DataFrame:
    return P.non_integer_text(raw, "record_uuid", "age")


def array_like_text(raw: DataFrame) -> DataFrame:
    return P.array_like_text(raw, "record_uuid", ["payment_history", "contracted_services"])


def bronze_statements(spark: SparkSession, stored: DataFrame, s: Silver) -> dict[str, DataFrame]:
    """The bronze profiling statements, by name; ``stored`` is the bronze table as its files hold it."""
    raw = s.raw
    return {
        "row_count": P.row_count(raw, RAW),
        "columns": P.columns_profile(spark, stored, RAW),
        "key_completeness": P.key_completeness(raw, RAW, "record_uuid", "customer_id"),
        "duplicate_record_uuids": P.duplicate_values(raw, ["record_uuid"]),
        "duplicate_customer_ids": P.duplicate_values(raw, ["customer_id"]),
        "normalized_frequencies": normalized_frequencies(raw),
        "device_brand_frequencies": P.value_frequencies(raw, ["device_brand"]),
        "city_country_conflicts": P.city_country_conflicts(raw, trim_spaces("city"), trim_spaces("country"), RAW),
        "malformed_dates": malformed_dates(raw),
        "future_dates": future_dates(raw, s.params.as_of),
        "non_integer_ages": non_integer_ages(raw),
        "array_like_text": array_like_text(raw),
    }


def silver_statements(spark: SparkSession, s: Silver) -> dict[str, DataFrame]:
    """The silver profiling statements, by name."""
    c = s.cleaned
    return {
        "row_count": P.row_count(c, SILVER),
        "columns": P.columns_profile(spark, c, SILVER),
        "key_completeness": P.key_completeness(c, SILVER, KEY, "cleaned_customer_id"),
        "duplicate_record_uuids": P.duplicate_values(c, [KEY]),
        "duplicate_customer_ids": P.duplicate_values(c, ["cleaned_customer_id"]),
        "value_frequencies": P.value_frequencies(c, SILVER_FREQUENCY_COLUMNS),
        "city_country_conflicts": P.city_country_conflicts(c, F.col("cleaned_city"), F.col("cleaned_country"), SILVER),
        "missing_dates": missing_dates(s),
        "future_dates": c.filter(F.col("cleaned_registration_date") > F.lit(s.params.as_of)).select(
            KEY, "cleaned_registration_date"
        ),
        "non_integer_ages": P.non_integer_text(c, KEY, "cleaned_age"),
    }
