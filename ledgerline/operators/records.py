"""Record-level operators: key filtering, category standardisation and audit stamping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import capitalize_words, clean_plan_type, title
from ledgerline.operators.mapping import correct_country_from_city
from ledgerline.plans.params import DATA_ORIGIN, RunParams
from ledgerline.sources.tables import CITY_COUNTRY, Lookups

INVALID_KEY_PREFIX = "invalid-uuid"

# Category columns standardised through a value lookup, in processing order.
CATEGORY_COLUMNS = ("country", "city", "operator", "plan_type", "device_brand", "status")


def clean_record_key(df: DataFrame, key: str = "record_uuid", out: str | None = None) -> DataFrame:
    """Keep rows whose key is not NULL, not '' and does not start with 'invalid-uuid' (exact case).

    Any other text, padded or upper-case, is a valid key. Nothing is de-duplicated.
    """
    k = F.col(key)
    kept = df.filter(k.isNotNull() & (k != "") & ~k.startswith(INVALID_KEY_PREFIX))
    return kept.withColumnRenamed(key, out) if out and out != key else kept


def title_categories(df: DataFrame) -> DataFrame:
    """Add ``raw_<column>``: each category's title-cased value before any lookup."""
    return df.withColumns(
        {
            f"raw_{c}": (clean_plan_type(F.col(c)) if c == "plan_type" else title(F.col(c)))
            for c in CATEGORY_COLUMNS
        }
    )


def unique_keys(lookup: DataFrame, key: str) -> DataFrame:
    """The lookup with one row per key.

    Lookup keys are unique, so this changes no rows; stating it lets the optimizer drop the
    left join of a lookup whose mapped column a query does not use, together with the work of
    preparing its join key. Lookups are small fixed reference tables, so the de-duplication runs
    in one partition, without an exchange.
    """
    return lookup.coalesce(1).dropDuplicates([key])


def standardize_categories(df: DataFrame, lookups: Lookups) -> DataFrame:
    """Title-case, map through the lookups and correct the country from the city.

    Adds ``raw_<column>`` for the six categories, ``mapped_country`` (before the city
    correction), ``cleaned_city``, ``cleaned_operator``, ``cleaned_plan_type``,
    ``cleaned_device_brand``, ``cleaned_status`` and ``cleaned_country``. The six lookups are
    left-joined side by side and the mapped values computed in one projection.
    """
    out = title_categories(df)
    helpers = []
    for c in CATEGORY_COLUMNS:
        key, clean = f"__{c}_key", f"__{c}_clean"
        lk = unique_keys(lookups.value_lookup(c), "dirty_value").select(
            F.col("dirty_value").alias(key), F.col("clean_value").alias(clean)
        )
        out = out.join(lk, F.col(f"raw_{c}") == F.col(key), "left")
        helpers += [key, clean]
    out = out.withColumns(
        {
            ("mapped_country" if c == "country" else f"cleaned_{c}"): capitalize_words(
                F.coalesce(F.col(f"__{c}_clean"), F.col(f"raw_{c}"))
            )
            for c in CATEGORY_COLUMNS
        }
    ).drop(*helpers)
    cities = unique_keys(lookups.table(CITY_COUNTRY), "city")
    return correct_country_from_city(out, "cleaned_city", "mapped_country", cities, "cleaned_country")


def add_audit_columns(df: DataFrame, params: RunParams) -> DataFrame:
    """Stamp the run's build time and the bronze table the rows came from."""
    return df.withColumns(
        {"ingestion_timestamp": F.lit(params.run_ts).cast("timestamp"), "data_origin": F.lit(DATA_ORIGIN)}
    )
