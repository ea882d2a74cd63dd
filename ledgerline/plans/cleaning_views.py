"""Row-by-row views of the individual cleaning rules over bronze records.

Each view shows one rule's input and output side by side for every bronze row (or every row with
a usable key), so a rule can be inspected and tested on its own. They are narrow projections of
the bronze scan: no shuffle, and the lookup joins are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import clean_date
from ledgerline.functions.json import is_json_array
from ledgerline.functions.numbers import (
    clean_age,
    clean_coordinate,
    clean_customer_id,
    clean_numeric_default,
    clean_payment_amount,
)
from ledgerline.functions.text import clean_device_model, clean_email, clean_plan_type, title
from ledgerline.operators.nested import explode_payment_objects, explode_service_names
from ledgerline.operators.records import add_audit_columns, clean_record_key, standardize_categories
from ledgerline.plans.params import RunParams
from ledgerline.plans.silver import KEY, NUMERIC_DEFAULTS
from ledgerline.sources.tables import Lookups


def title_text(raw: DataFrame) -> DataFrame:
    """Names and categories trimmed, blanked to NULL and capitalised."""
    return raw.select(
        "record_uuid",
        title("first_name").alias("cleaned_first_name"),
        title("last_name").alias("cleaned_last_name"),
        *[title(c).alias(f"raw_{c}") for c in ("country", "city", "operator", "device_brand", "status")],
    )


def contact_fields(raw: DataFrame) -> DataFrame:
    """E-mail trimmed and blanked to NULL; phone number as stored."""
    return raw.select(
        "record_uuid", clean_email("email").alias("cleaned_email"), F.col("phone_number").alias("cleaned_phone_number")
    )


def ages(raw: DataFrame) -> DataFrame:
    return raw.select("record_uuid", "age", clean_age("age").alias("cleaned_age"))


def plan_types(raw: DataFrame) -> DataFrame:
    return raw.select("record_uuid", "plan_type", clean_plan_type("plan_type").alias("raw_plan_type"))


def device_models(raw: DataFrame) -> DataFrame:
    return raw.select("record_uuid", clean_device_model("device_model").alias("cleaned_device_model"))


def numeric_defaults(raw: DataFrame) -> DataFrame:
    order = (
        "cleaned_monthly_data_gb",
        "cleaned_monthly_bill_usd",
        "cleaned_credit_limit",
        "cleaned_data_usage_current_month",
        "cleaned_credit_score",
    )
    src = {dst: s for s, dst in NUMERIC_DEFAULTS}
    return raw.select("record_uuid", *[clean_numeric_default(src[d]).alias(d) for d in order])


def coordinates(raw: DataFrame) -> DataFrame:
    return raw.select(
        "record_uuid",
        clean_coordinate("latitude").alias("cleaned_latitude"),
        clean_coordinate("longitude").alias("cleaned_longitude"),
    )


def customer_ids(raw: DataFrame) -> DataFrame:
    return raw.select("record_uuid", "customer_id", clean_customer_id("customer_id").alias("cleaned_customer_id"))


def dates(raw: DataFrame, params: RunParams) -> DataFrame:
    return raw.select(
        "record_uuid",
        clean_date("registration_date", params.as_of).alias("cleaned_registration_date"),
        clean_date("last_payment_date", params.as_of).alias("cleaned_last_payment_date"),
    )


def record_keys(raw: DataFrame) -> DataFrame:
    return clean_record_key(raw, "record_uuid", KEY).select(KEY)


def payment_amounts(raw: DataFrame) -> DataFrame:
    """Each payment element's amount as money, keyed by record and element position."""
    elements = explode_payment_objects(clean_record_key(raw, "record_uuid", KEY), keep=(KEY,))
    return elements.select(
        KEY, "element_index", clean_payment_amount("amount_text", F.col("amount_is_number")).alias("payment_amount")
    )


def audit_columns(raw: DataFrame, params: RunParams) -> DataFrame:
    return add_audit_columns(clean_record_key(raw, "record_uuid", KEY).select(KEY), params)


def mapped_values(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Each category after its value lookup; the country before the city correction."""
    std = standardize_categories(raw, lookups)
    return std.select(
        "record_uuid",
        "mapped_country",
        "cleaned_city",
        "cleaned_operator",
        "cleaned_plan_type",
        "cleaned_device_brand",
        "cleaned_status",
    )


def country_from_city(raw: DataFrame, lookups: Lookups) -> DataFrame:
    return standardize_categories(raw, lookups).select("record_uuid", "cleaned_city", "cleaned_country")


def json_array_flags(raw: DataFrame) -> DataFrame:
    """Whether each usable record's payment history and service list hold a top-level JSON array."""
    return clean_record_key(raw, "record_uuid", KEY).select(
        KEY,
        is_json_array("payment_history").alias("payment_history_is_array"),
        is_json_array("contracted_services").alias("contracted_services_is_array"),
    )


def payment_elements(raw: DataFrame) -> DataFrame:
    """One row per payment-history element with its fields as text."""
    return explode_payment_objects(clean_record_key(raw, "record_uuid", KEY), keep=(KEY,)).drop("amount_is_number")


def service_elements(raw: DataFrame) -> DataFrame:
    """One row per usable service-list element, cleaned and capitalised."""
    return explode_service_names(clean_record_key(raw, "record_uuid", KEY), keep=(KEY,))
