"""The job catalog: every table, answer, profile, check and model as a call on a dataset folder.

``CustomerJobs`` fixes a run's parameters (as-of day, build timestamp) and an optional output
root; each method takes a Spark session and a folder holding ``raw_customers.parquet`` and the
lookup tables, and returns a lazy DataFrame. Jobs that store tables write under the output root,
or under a fresh folder in the cluster's checkpoint folder when no root is given.

Jobs whose input is files rather than a dataset folder (JSON ingest, CSV lookups, streams) take
those paths explicitly; see ``ingest_json``, ``load_lookup_csvs`` and the ``stream_*`` methods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.json import enable_last_duplicate_key_wins
from ledgerline.operators.quality import KeyCheckFailed, run_suite
from ledgerline.operators.records import clean_record_key
from ledgerline.plans import audits, bundles, cleaning_views as views, deliveries, drift, estimates, forecasts, identity, insights, models, payments, places, profiles, records, releases
from ledgerline.plans import refresh as R
from ledgerline.plans.gold import Gold
from ledgerline.plans.params import RunParams
from ledgerline.plans.quality_checks import SUITE_RULES, primary_key_checks, raw_null_counts, suite_tables, unique_checks
from ledgerline.plans.run import load_gold, load_silver
from ledgerline.plans.silver import KEY, Silver, clean_keyed
from ledgerline.sources import bronze as B
from ledgerline.sources.store import TableStore, checkpoint_root, scratch_folder
from ledgerline.sources.tables import CITY_COUNTRY, LOOKUP_COLUMNS, LOOKUP_NAMES, RAW_SCHEMA, load_lookups, read_raw, read_table
from ledgerline.streaming import jobs as S


class CustomerJobs:
    """All jobs of the customer pipeline for one set of run parameters."""

    def __init__(self, params: RunParams, output_root: str | None = None):
        self.params = params
        self.output_root = output_root

    # -- helpers -----------------------------------------------------------------------------
    def silver(self, spark: SparkSession, base: str) -> Silver:
        return load_silver(spark, base, self.params)

    def gold(self, spark: SparkSession, base: str) -> Gold:
        return load_gold(spark, base, self.params)

    def store(self, spark: SparkSession, purpose: str) -> TableStore:
        root = f"{self.output_root.rstrip('/')}" if self.output_root else scratch_folder(spark, purpose)
        return TableStore(spark, root)

    def _raw(self, spark: SparkSession, base: str) -> DataFrame:
        return read_raw(spark, base)

    # -- cleaning rules, one view each -----------------------------------------------------------
    def clean_title_text(self, spark, base):
        return views.title_text(self._raw(spark, base))

    def clean_contact_fields(self, spark, base):
        return views.contact_fields(self._raw(spark, base))

    def clean_age(self, spark, base):
        return views.ages(self._raw(spark, base))

    def clean_plan_type(self, spark, base):
        return views.plan_types(self._raw(spark, base))

    def clean_device_model(self, spark, base):
        return views.device_models(self._raw(spark, base))

    def clean_numeric_default(self, spark, base):
        return views.numeric_defaults(self._raw(spark, base))

    def clean_coordinates(self, spark, base):
        return views.coordinates(self._raw(spark, base))

    def clean_customer_id(self, spark, base):
        return views.customer_ids(self._raw(spark, base))

    def clean_date(self, spark, base):
        return views.dates(self._raw(spark, base), self.params)

    def clean_record_key(self, spark, base):
        return views.record_keys(self._raw(spark, base))

    def clean_payment_amount(self, spark, base):
        enable_last_duplicate_key_wins(spark)
        return views.payment_amounts(self._raw(spark, base))

    def add_audit_columns(self, spark, base):
        return views.audit_columns(self._raw(spark, base), self.params)

    def map_dirty_values(self, spark, base):
        s = self.silver(spark, base)
        return views.mapped_values(s.raw, s.lookups)

    def correct_country_from_city(self, spark, base):
        s = self.silver(spark, base)
        return views.country_from_city(s.raw, s.lookups)

    def json_array_filter(self, spark, base):
        enable_last_duplicate_key_wins(spark)
        return views.json_array_flags(self._raw(spark, base))

    def json_explode_objects(self, spark, base):
        enable_last_duplicate_key_wins(spark)
        return views.payment_elements(self._raw(spark, base))

    def json_explode_text(self, spark, base):
        enable_last_duplicate_key_wins(spark)
        return views.service_elements(self._raw(spark, base))

    # -- silver and gold tables ----------------------------------------------------------------
    def silver_cleaned_customers(self, spark, base):
        return self.silver(spark, base).cleaned

    def silver_exploded_payment_history(self, spark, base):
        return self.silver(spark, base).payments

    def silver_services_list(self, spark, base):
        return self.silver(spark, base).services

    def silver_customers_full(self, spark, base):
        return self.silver(spark, base).full

    def gold_customer_summary(self, spark, base):
        return self.gold(spark, base).customer_summary

    def gold_services_summary(self, spark, base):
        return self.gold(spark, base).services_summary

    def gold_revenue_summary(self, spark, base):
        return self.gold(spark, base).revenue_summary

    def gold_payment_behavior(self, spark, base):
        return self.gold(spark, base).payment_behavior

    def gold_acquisition_trends(self, spark, base):
        return self.gold(spark, base).acquisition_trends

    def gold_customer_distribution_location(self, spark, base):
        return self.gold(spark, base).customer_distribution_location

    # -- business statements -------------------------------------------------------------------
    def arpu_by_plan(self, spark, base):
        return insights.arpu_by_plan(self.gold(spark, base))

    def revenue_by_country(self, spark, base):
        return insights.revenue_by_country(self.gold(spark, base))

    def segment_revenue_by_country(self, spark, base):
        return insights.segment_revenue_by_country(self.gold(spark, base))

    def segment_revenue_by_age_group(self, spark, base):
        return insights.segment_revenue_by_age_group(self.gold(spark, base))

    def segment_revenue_by_operator(self, spark, base):
        return insights.segment_revenue_by_operator(self.gold(spark, base))

    def customers_by_country(self, spark, base):
        return insights.customers_by_country(self.gold(spark, base))

    def avg_age_by_plan(self, spark, base):
        return insights.avg_age_by_plan(self.gold(spark, base))

    def avg_age_by_country_operator(self, spark, base):
        return insights.avg_age_by_country_operator(self.gold(spark, base))

    def customers_by_operator(self, spark, base):
        return insights.customers_by_operator(self.gold(spark, base))

    def customers_by_credit_segment(self, spark, base):
        return insights.customers_by_credit_segment(self.gold(spark, base))

    def device_brand_popularity(self, spark, base):
        return insights.device_brand_popularity(self.gold(spark, base))

    def device_brand_by_country_operator(self, spark, base):
        return insights.device_brand_by_country_operator(self.gold(spark, base))

    def device_brand_by_plan(self, spark, base):
        return insights.device_brand_by_plan(self.gold(spark, base))

    def service_popularity(self, spark, base):
        return insights.service_popularity(self.gold(spark, base))

    def top_service_combinations(self, spark, base):
        return insights.top_service_combinations(self.gold(spark, base))

    def pct_with_payment_issues(self, spark, base):
        return insights.pct_with_payment_issues(self.gold(spark, base))

    def customers_with_pending_payments(self, spark, base):
        return insights.customers_with_pending_payments(self.gold(spark, base))

    def credit_score_vs_problem_payments(self, spark, base):
        return insights.credit_score_vs_problem_payments(self.gold(spark, base))

    def new_customers_by_month(self, spark, base):
        return insights.new_customers_by_month(self.gold(spark, base))

    def new_customers_by_month_operator(self, spark, base):
        return insights.new_customers_by_month_operator(self.gold(spark, base))

    def customer_status_share(self, spark, base):
        return insights.customer_status_share(self.gold(spark, base))

    def top_service_combinations_by_revenue(self, spark, base):
        return insights.top_service_combinations_by_revenue(self.gold(spark, base))

    def mean_median_revenue(self, spark, base):
        return insights.mean_median_revenue(self.gold(spark, base))

    # -- profiling -----------------------------------------------------------------------------
    def profile_row_count(self, spark, base):
        return profiles.row_counts(self.silver(spark, base))

    def profile_columns(self, spark, base):
        return profiles.columns(spark, read_table(spark, base, "raw_customers"), self.silver(spark, base))

    def profile_key_completeness(self, spark, base):
        return profiles.key_completeness(self.silver(spark, base))

    def profile_duplicate_keys(self, spark, base):
        return profiles.duplicate_keys(self._raw(spark, base))

    def profile_normalized_frequencies(self, spark, base):
        return profiles.normalized_frequencies(self._raw(spark, base))

    def profile_value_frequencies(self, spark, base):
        return profiles.value_frequencies(self.silver(spark, base))

    def profile_city_country_conflicts(self, spark, base):
        return profiles.city_country_conflicts(self.silver(spark, base))

    def profile_malformed_dates(self, spark, base):
        return profiles.malformed_dates(self._raw(spark, base))

    def profile_missing_dates(self, spark, base):
        return profiles.missing_dates(self.silver(spark, base))

    def profile_future_dates(self, spark, base):
        return profiles.future_dates(self._raw(spark, base), self.params.as_of)

    def profile_non_integer_ages(self, spark, base):
        return profiles.non_integer_ages(self._raw(spark, base))

    def profile_array_like_text(self, spark, base):
        return profiles.array_like_text(self._raw(spark, base))

    def raw_profile_report(self, spark, base):
        """Store every bronze profiling statement; one row per statement with its row count."""
        statements = profiles.bronze_statements(spark, read_table(spark, base, "raw_customers"), self.silver(spark, base))
        return R.store_profiles(self.store(spark, "raw_profile_report"), "bronze_profile", statements)

    def silver_profile_report(self, spark, base):
        """Store every silver profiling statement; one row per statement with its row count."""
        s = self.silver(spark, base)
        return R.store_profiles(self.store(spark, "silver_profile_report"), "silver_profile", profiles.silver_statements(spark, s))

    # -- data quality --------------------------------------------------------------------------
    def check_not_null(self, spark, base):
        return raw_null_counts(self._raw(spark, base))

    def check_unique(self, spark, base):
        s = self.silver(spark, base)
        return unique_checks(s, s.lookups)

    def check_primary_key(self, spark, base):
        return primary_key_checks(self.silver(spark, base))

    def check_suite_report(self, spark, base):
        """Run all 18 assertions and store the report; returns the stored report."""
        store = self.store(spark, "check_suite_report")
        return R.store_quality_report(store, Gold(R.materialized(store, self.silver(spark, base))))

    def check_suite(self, spark, base):
        """The check-suite report without storing it."""
        return run_suite(suite_tables(self.gold(spark, base)), SUITE_RULES)

    # -- de-duplication and record grain ---------------------------------------------------------
    def dedupe_quarantine_records(self, spark, base):
        """Store the de-duplicated silver table and the quarantine; return the per-key outcomes."""
        cleaned = self.silver(spark, base).cleaned
        store = self.store(spark, "dedupe_quarantine_records")
        store.write(records.deduplicated(cleaned), "silver", "silver_cleaned_customers_unique")
        store.write(records.quarantined(cleaned), "silver", "silver_cleaned_customers_quarantine")
        return records.dedupe_outcomes(cleaned)

    def customer_360(self, spark, base):
        return records.customer_360(self.silver(spark, base).parts, self.params)

    def segment_revenue_record_grain(self, spark, base):
        return records.segment_revenue_record_grain(self.customer_360(spark, base))

    def revenue_by_payment_month(self, spark, base):
        return records.revenue_by_payment_month(self.silver(spark, base).payments)

    def cohort_payment_issue_rate(self, spark, base):
        return records.cohort_payment_issue_rate(self.customer_360(spark, base))

    def operator_share_by_country(self, spark, base):
        return records.operator_share_by_country(self.customer_360(spark, base))

    def revenue_cube(self, spark, base):
        return records.revenue_cube(self.customer_360(spark, base))

    def payment_anomalies(self, spark, base):
        return payments.payment_anomalies(self.silver(spark, base).parts, self.params)

    def payment_status_mix_by_operator(self, spark, base):
        return payments.payment_status_mix(self.silver(spark, base).cleaned)

    def active_customer_sketches(self, spark, base):
        """Store one sketch of paying customers per month; returns the estimates for all spans of months."""
        store = self.store(spark, "active_customer_sketches")
        store.write(payments.monthly_customer_sketches(self.silver(spark, base).cleaned, self.params), "gold", "customer_sketches")
        return payments.customers_by_span(store.read("gold", "customer_sketches"))

    def service_bundle_rules(self, spark, base):
        checkpoint_root(spark)
        return bundles.service_bundle_rules(self.silver(spark, base).cleaned)

    def city_from_coordinates(self, spark, base):
        s = self.silver(spark, base)
        return places.city_from_coordinates(s.cleaned, s.lookups.table(CITY_COUNTRY))

    # -- deliveries over time --------------------------------------------------------------------
    def _deliveries(self, spark: SparkSession, base: str) -> DataFrame:
        enable_last_duplicate_key_wins(spark)
        return read_table(spark, base, "raw_customer_versions", deliveries.DELIVERY_SCHEMA)

    def _cleaned_deliveries(self, spark: SparkSession, base: str) -> DataFrame:
        return deliveries.cleaned_deliveries(self._deliveries(spark, base), load_lookups(spark, base), self.params)

    def customer_360_history(self, spark, base):
        return deliveries.version_history(self._cleaned_deliveries(spark, base), self.params)

    def subscriber_movements(self, spark, base):
        last = self._deliveries(spark, base).agg(F.max("delivered_on")).first()[0]
        return deliveries.subscriber_movements(self.customer_360_history(spark, base), last or self.params.as_of)

    def plan_at_payment(self, spark, base):
        return deliveries.plan_at_payment(self._cleaned_deliveries(spark, base), self.params)

    def incremental_refresh(self, spark, base):
        """Bring the stored silver and gold tables up to date with all deliveries; returns the delivery log."""
        store = self.store(spark, "incremental_refresh")
        return deliveries.apply_deliveries(store, self._deliveries(spark, base), load_lookups(spark, base), self.params)

    def delivery_drift_report(self, spark, base):
        keyed = clean_record_key(self._deliveries(spark, base), "record_uuid", KEY)
        return drift.delivery_drift(clean_keyed(keyed, load_lookups(spark, base), self.params, keep=("delivered_on",)), "delivered_on")

    # -- audits --------------------------------------------------------------------------------
    def unmapped_category_values(self, spark, base):
        s = self.silver(spark, base)
        return audits.unmapped_category_values(s.raw, s.lookups)

    def suggest_mapping_candidates(self, spark, base):
        s = self.silver(spark, base)
        return audits.suggest_mapping_candidates(s.raw, s.lookups)

    def city_country_corrections(self, spark, base):
        s = self.silver(spark, base)
        return audits.city_country_corrections(s.raw, s.lookups)

    def column_quality_scorecard(self, spark, base):
        s = self.silver(spark, base)
        return audits.column_quality_scorecard(s.raw, s.lookups, self.params)

    # -- estimates -----------------------------------------------------------------------------
    def approx_customers_by_country(self, spark, base):
        return estimates.approx_customers_by_country(self.silver(spark, base).cleaned)

    def approx_revenue_quantiles(self, spark, base):
        return estimates.approx_revenue_quantiles(self.gold(spark, base).revenue_summary)

    def approx_top_device_models(self, spark, base):
        return estimates.approx_top_device_models(self.silver(spark, base).cleaned)

    def acquisition_forecast(self, spark, base):
        return forecasts.acquisition_forecast(self.gold(spark, base).acquisition_trends, self.params.as_of)

    # -- identity and models ---------------------------------------------------------------------
    def customer_entity_resolution(self, spark, base):
        return identity.customer_entity_resolution(spark, self._raw(spark, base))

    def customer_master(self, spark, base):
        s = self.silver(spark, base)
        return identity.customer_master(self.customer_entity_resolution(spark, base), s.raw, s.lookups, self.customer_360(spark, base))

    def payment_problem_model(self, spark, base):
        return models.payment_problem_model(self.customer_360(spark, base), self.params)

    def churn_status_model(self, spark, base):
        return models.churn_status_model(self.customer_360(spark, base), self.params)

    def customer_segments(self, spark, base):
        return models.customer_segments(self.customer_360(spark, base))

    # -- refresh jobs ----------------------------------------------------------------------------
    def silver_refresh(self, spark, base):
        """Replace the four silver tables; a failed key check writes nothing and returns no rows."""
        store = self.store(spark, "silver_refresh")
        try:
            return R.refresh_silver(store, self.silver(spark, base))
        except KeyCheckFailed:
            return spark.createDataFrame([], "table_name string, row_count bigint")

    def silver_refresh_in_turn(self, spark, base, deliveries=("raw_customers_keyed", "raw_customers")):
        """Refresh the silver tables from one delivery after another; a refused one changes nothing.

        Returns the tables as they are stored in the end, no rows if every delivery was refused.
        """
        enable_last_duplicate_key_wins(spark)
        store, lookups = self.store(spark, "silver_refresh"), load_lookups(spark, base)
        stored = spark.createDataFrame([], "table_name string, row_count bigint")
        for name in deliveries:
            try:
                stored = R.refresh_silver(store, Silver(read_table(spark, base, name, RAW_SCHEMA), lookups, self.params))
            except KeyCheckFailed:
                continue
        return stored

    def gold_refresh(self, spark, base):
        store = self.store(spark, "gold_refresh")
        return R.refresh_gold(store, Gold(R.materialized(store, self.silver(spark, base))))

    def insights_report(self, spark, base):
        store = self.store(spark, "insights_report")
        return R.store_insights(store, Gold(R.materialized(store, self.silver(spark, base))))

    def mapping_release(self, spark, base):
        """Publish the tables under lookups extended by the suggested corrections; returns what changed."""
        enable_last_duplicate_key_wins(spark)
        store, lookups = self.store(spark, "mapping_release"), load_lookups(spark, base)
        return releases.release_lookups(store, self._raw(spark, base), lookups, self.suggest_mapping_candidates(spark, base), self.params)

    # -- file inputs -----------------------------------------------------------------------------
    def ingest_json(self, spark: SparkSession, raw_path: str) -> DataFrame:
        """Read raw JSON files and replace the stored bronze table with them."""
        store = self.store(spark, "bronze_ingest_json")
        store.write(B.read_bronze_json(spark, raw_path), "bronze", "raw_customers")
        return store.read("bronze", "raw_customers")

    def load_lookup_csvs(self, spark: SparkSession, csv_folder: str) -> DataFrame:
        """Read the seven lookup CSVs, store each as its own table, return them in one long table."""
        store = self.store(spark, "lookup_load_csv")
        paths = B.lookup_csv_paths(csv_folder)
        parts = []
        for name in LOOKUP_NAMES:
            store.write(B.read_lookup_csv(spark, paths[name], name), "lookups", name)
            key, value = LOOKUP_COLUMNS[name]
            parts.append(
                store.read("lookups", name).select(
                    F.lit(name).alias("lookup_name"), F.col(key).alias("key_value"), F.col(value).alias("mapped_value")
                )
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def full_refresh(self, spark: SparkSession, raw_path: str, lookup_base: str) -> DataFrame:
        """Bronze from JSON files, then silver, gold and the check suite, into the output root."""
        store = self.store(spark, "full_refresh")
        lookups = load_lookups(spark, lookup_base)
        return R.full_refresh(spark, store, lambda: B.read_bronze_json(spark, raw_path), lookups, self.params)

    def stream_bronze(self, spark: SparkSession, landing: str) -> DataFrame:
        store = self.store(spark, "bronze_stream_ingest")
        return S.stream_bronze_ingest(spark, landing, store.path("bronze", "raw_customers"), store.path("_checkpoints", "bronze"))

    def stream_acquisition_counts(self, spark: SparkSession, landing: str, lookup_base: str) -> DataFrame:
        store = self.store(spark, "streaming_acquisition_counts")
        lookups = load_lookups(spark, lookup_base)
        return S.stream_acquisition_counts(
            spark, S.raw_stream(spark, landing), lookups, self.params,
            store.path("gold", "acquisition_counts"), store.path("_checkpoints", "acquisition_counts"),
        )

    def stream_payment_behavior(self, spark: SparkSession, landing: str, lookup_base: str) -> DataFrame:
        store = self.store(spark, "streaming_payment_behavior")
        lookups = load_lookups(spark, lookup_base)
        return S.stream_payment_behavior(
            spark, S.raw_stream(spark, landing), lookups, self.params,
            store.path("gold", "payment_behavior"), store.path("_checkpoints", "payment_behavior"),
        )

    def stream_latest_versions(self, spark: SparkSession, landing: str, lookup_base: str) -> DataFrame:
        store = self.store(spark, "silver_upsert_latest_version")
        lookups = load_lookups(spark, lookup_base)
        return S.stream_latest_versions(
            spark, S.raw_stream(spark, landing), lookups, self.params,
            store.path("silver", "latest_versions"), store.path("_checkpoints", "latest_versions"),
        )

    def stream_overdue_payments(self, spark: SparkSession, landing: str, max_files: int = 100) -> DataFrame:
        store = self.store(spark, "overdue_payment_alerts")
        raw = S.raw_stream(spark, landing, max_files, deliveries.DELIVERY_SCHEMA)
        return S.stream_overdue_payments(spark, raw, self.params, store.path("gold", "unpaid_payments"), store.path("_checkpoints", "unpaid_payments"))
