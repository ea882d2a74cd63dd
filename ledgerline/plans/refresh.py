"""Refresh jobs that build a layer and store its tables, replacing earlier versions.

* ``refresh_silver`` checks the record key before writing anything: a NULL or repeated key
  raises ``KeyCheckFailed`` and leaves the stored silver tables untouched.
* ``refresh_gold`` stores the six gold tables.
* ``store_insights`` stores the 23 business answers.
* ``store_profiles`` stores profiling statements; ``store_quality_report`` the check suite.
* ``full_refresh`` chains bronze, silver, gold and the check suite, stopping at a failed layer.

Each job returns a small summary DataFrame read back from what it stored, one row per table.
The silver tables are derived from the stored cleaned records, which cuts the lineage after the
most expensive step; the gold tables are derived from the stored silver tables.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.quality import KeyCheckFailed, primary_key_check, run_suite
from ledgerline.plans import insights
from ledgerline.plans.gold import Gold
from ledgerline.plans.params import RunParams
from ledgerline.plans.quality_checks import SUITE_RULES, suite_tables
from ledgerline.plans.silver import KEY, Silver, by_frequency, customers_full, payment_rows, service_lists
from ledgerline.sources.store import TableStore

SILVER_TABLES = (
    "silver_cleaned_customers",
    "silver_exploded_payment_history",
    "silver_services_list",
    "silver_customers_full",
)
GOLD_TABLES = (
    "gold_customer_summary",
    "gold_services_summary",
    "gold_revenue_summary",
    "gold_payment_behavior",
    "gold_acquisition_trends",
    "gold_customer_distribution_location",
)
STATEMENTS_AT_ONCE = 4


def _counts(store: TableStore, layer: str, names, label: str = "table_name", with_layer: bool = False) -> DataFrame:
    parts = []
    for name in names:
        df = store.read(layer, name).agg(F.count("*").alias("row_count"))
        cols = [F.lit(name).alias(label), "row_count"]
        if with_layer:
            cols.insert(0, F.lit(layer).alias("layer"))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stored_tables(store: TableStore) -> DataFrame:
    """(layer, table_name, row_count) of the bronze table and all silver and gold tables of a store."""
    layers = (("bronze", ["raw_customers"]), ("silver", SILVER_TABLES), ("gold", GOLD_TABLES))
    bronze, silver, gold = (_counts(store, layer, names, with_layer=True) for layer, names in layers)
    return bronze.unionByName(silver).unionByName(gold)


def stage_silver(store: TableStore, cleaned: DataFrame, params: RunParams) -> Silver:
    """Write the next versions of the four silver tables from the cleaned records; returns them read back."""
    stored = store.stage(cleaned, "silver", "silver_cleaned_customers")
    payments = store.stage(payment_rows(stored, params), "silver", "silver_exploded_payment_history")
    services = store.stage(service_lists(stored), "silver", "silver_services_list")
    full = store.stage(customers_full(stored, params), "silver", "silver_customers_full")
    return StoredSilver(params, stored, payments, services, full)


def stage_gold(store: TableStore, gold: Gold) -> None:
    """Write the next versions of the six gold tables."""
    for name in GOLD_TABLES:
        store.stage(getattr(gold, name.removeprefix("gold_")), "gold", name)


def refresh_silver(store: TableStore, silver: Silver) -> DataFrame:
    """Check the key, then replace the four silver tables at once; raises ``KeyCheckFailed`` on a bad key."""
    check = primary_key_check(silver.cleaned, "silver_cleaned_customers", KEY).first()
    if not check["passed"]:
        raise KeyCheckFailed(
            f"cleaned_record_uuid is not a primary key: {check['null_keys']} NULL keys, "
            f"{check['duplicate_keys']} repeated keys; silver tables left unchanged"
        )
    stage_silver(store, silver.cleaned, silver.params)
    store.commit()
    return _counts(store, "silver", SILVER_TABLES)


class StoredSilver(Silver):
    """Silver tables read back from a store instead of being rebuilt."""

    def __init__(self, params: RunParams, cleaned: DataFrame, payments: DataFrame, services: DataFrame, full: DataFrame):
        self.params = params
        keyed = cleaned.select(KEY, "payment_history", "contracted_services")
        self.__dict__.update({"cleaned": cleaned, "parts": by_frequency(cleaned), "keyed": keyed, "payments": payments, "services": services, "full": full})


def stored_silver(store: TableStore, params: RunParams) -> Silver:
    """The current silver tables of a store."""
    return StoredSilver(params, *(store.read("silver", name) for name in SILVER_TABLES))


def materialized(store: TableStore, silver: Silver) -> Silver:
    """The run's silver layer re-based on stored tables.

    Jobs that store many tables from the same silver rows (gold refresh, the insight report, the
    check suite) write the cleaned records and the weighted record rows once and derive every
    output from those stored tables: cleaning and JSON parsing run once per job instead of once
    per output, and the lineage of every output starts at a stored table.
    """
    store.write(silver.cleaned, "working", "cleaned_records")
    cleaned = store.read("working", "cleaned_records")
    base = Silver(silver.raw, silver.lookups, silver.params)
    base.__dict__.update({"cleaned": cleaned, "parts": by_frequency(cleaned), "keyed": cleaned.select(KEY, "payment_history", "contracted_services")})
    store.write(base.weighted, "working", "weighted_records")
    base.__dict__["weighted"] = store.read("working", "weighted_records")
    return base


def with_stored_weights(store: TableStore, silver: Silver) -> Silver:
    """``silver`` with its weighted record rows stored, as three gold tables read them."""
    silver.__dict__["weighted"] = store.stage(silver.weighted, "working", "weighted_records")
    return silver


def refresh_gold(store: TableStore, gold: Gold) -> DataFrame:
    """Replace the six gold tables built from ``gold``'s silver tables, all at once."""
    stage_gold(store, gold)
    store.commit()
    return _counts(store, "gold", GOLD_TABLES)


def with_stored_summaries(store: TableStore, gold: Gold) -> Gold:
    """``gold`` with those tables stored that several business statements read, so that each is built once."""
    for name in ("revenue_summary", "payment_behavior", "acquisition_trends"):
        gold.__dict__[name] = store.stage(getattr(gold, name), "working", name)
    return gold


def store_insights(store: TableStore, gold: Gold) -> DataFrame:
    """Answer and store all 23 business statements; one row per statement with its row count.

    Statements don't depend on each other, so some run side by side and fill the cores that others leave idle.
    """
    gold = with_stored_summaries(store, gold)
    with ThreadPoolExecutor(STATEMENTS_AT_ONCE) as pool:
        list(pool.map(lambda name: store.stage(insights.STATEMENTS[name](gold), "insights", name), insights.STATEMENTS))
    store.commit()
    return _counts(store, "insights", insights.STATEMENTS, label="statement_name")


def store_profiles(store: TableStore, layer: str, statements: dict[str, DataFrame]) -> DataFrame:
    """Store each profiling statement under ``layer``; one row per statement with its row count."""
    for name, df in statements.items():
        store.stage(df, layer, name)
    store.commit()
    return _counts(store, layer, statements, label="statement_name")


def store_quality_report(store: TableStore, gold: Gold) -> DataFrame:
    """Run every assertion of the check suite and store the report; returns the stored report."""
    report = run_suite(suite_tables(gold), SUITE_RULES)
    store.write(report, "quality", "check_suite_report")
    return store.read("quality", "check_suite_report")


def full_refresh(
    spark: SparkSession,
    store: TableStore,
    ingest: Callable[[], DataFrame],
    lookups,
    params: RunParams,
) -> DataFrame:
    """Bronze, then silver, then gold, then the check suite; a failed layer stops later ones.

    ``ingest`` returns the bronze records read from the raw files. Returns (layer, table_name,
    row_count) for every table written in this run; a failed silver key check leaves only the
    bronze row, and silver and gold keep their previous contents.
    """
    store.write(ingest(), "bronze", "raw_customers")
    written = _counts(store, "bronze", ["raw_customers"], with_layer=True)
    silver = Silver(store.read("bronze", "raw_customers"), lookups, params)
    try:
        silver_counts = refresh_silver(store, silver)
    except KeyCheckFailed:
        return written
    gold = Gold(with_stored_weights(store, stored_silver(store, params)))
    gold_counts = refresh_gold(store, gold)
    store_quality_report(store, gold)
    return (
        written.unionByName(silver_counts.select(F.lit("silver").alias("layer"), "*"))
        .unionByName(gold_counts.select(F.lit("gold").alias("layer"), "*"))
    )
