"""Audits that help maintain the lookups and judge the cleaning.

* ``unmapped_category_values``: title-cased category values no lookup knows, with their counts.
* ``suggest_mapping_candidates``: for each unknown value, the nearest standard value within two
  edits (Spark's bounded ``levenshtein``), to propose new lookup rows.
* ``city_country_corrections``: records whose country the city lookup overrode.
* ``column_quality_scorecard``: per source column, missing values and values the cleaning rejected.

Unknown values are counted first (a map-side-combined aggregation), so the comparison with the
standard values runs over distinct values, not rows. The standard values come from the fixed
lookups; each unknown value meets only its own column's standard
values (an equi-join on the column name), at most a few dozen per column; the planner broadcasts
that side while its size estimate stays under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numbers import DECIMAL_NUMBER
from ledgerline.functions.text import trim_spaces
from ledgerline.operators.profiling import unpivot_values
from ledgerline.operators.records import CATEGORY_COLUMNS, clean_record_key, standardize_categories, title_categories
from ledgerline.plans.silver import KEY, clean_scalar_columns
from ledgerline.plans.params import RunParams
from ledgerline.sources.tables import CITY_COUNTRY, VALUE_LOOKUPS, Lookups
from ledgerline.functions.text import title


def standard_values(lookups: Lookups) -> DataFrame:
    """(column_name, value): title-cased standard values of every category column."""
    parts = []
    for name, column in VALUE_LOOKUPS:
        parts.append(lookups.tables[name].select(F.lit(column).alias("column_name"), title("clean_value").alias("value")))
    cc = lookups.tables[CITY_COUNTRY]
    parts.append(cc.select(F.lit("city").alias("column_name"), title("city").alias("value")))
    parts.append(cc.select(F.lit("country").alias("column_name"), title("correct_country").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("value").isNotNull()).distinct()


def known_values(lookups: Lookups) -> DataFrame:
    """(column_name, value): lookup keys as stored plus the standard values."""
    parts = [standard_values(lookups)]
    for name, column in VALUE_LOOKUPS:
        parts.append(lookups.tables[name].select(F.lit(column).alias("column_name"), F.col("dirty_value").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def unmapped_category_values(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """(column_name, value, rows) for title-cased category values that no lookup knows."""
    keyed = title_categories(clean_record_key(raw, "record_uuid", KEY))
    values = unpivot_values(keyed.select(*[F.col(f"raw_{c}").alias(c) for c in CATEGORY_COLUMNS]), CATEGORY_COLUMNS)
    counts = values.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count("*").alias("rows"))
    return counts.join(known_values(lookups), ["column_name", "value"], "left_anti")


def suggest_mapping_candidates(raw: DataFrame, lookups: Lookups, max_distance: int = 2) -> DataFrame:
    """Nearest standard value within ``max_distance`` edits for each unknown value.

    Ties go to the smallest standard value in code-point order; values with no candidate that
    close have no row.
    """
    unknown = unmapped_category_values(raw, lookups)
    std = standard_values(lookups).withColumnRenamed("value", "suggestion")
    pairs = unknown.join(std, "column_name").withColumn(
        "distance", F.levenshtein(F.col("value"), F.col("suggestion"), max_distance)
    )
    close = pairs.filter(F.col("distance").between(0, max_distance))
    best = close.groupBy("column_name", "value", "rows").agg(
        F.min(F.struct(F.col("distance"), F.col("suggestion"))).alias("best")
    )
    return best.select(
        "column_name", "value", F.col("best.suggestion").alias("suggestion"), F.col("best.distance").cast("int").alias("distance"), "rows"
    )


def city_country_corrections(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Records whose country the city lookup changed (NULL on one side counts as a change)."""
    std = standardize_categories(clean_record_key(raw, "record_uuid", KEY), lookups)
    changed = ~F.col("cleaned_country").eqNullSafe(F.col("mapped_country"))
    return std.filter(changed).select(F.col(KEY).alias("record_uuid"), "cleaned_city", "mapped_country", "cleaned_country")


# Source column -> cleaned column, for the scorecard.
SCORECARD_COLUMNS = (
    ("customer_id", "cleaned_customer_id"),
    ("age", "cleaned_age"),
    ("country", "cleaned_country"),
    ("city", "cleaned_city"),
    ("operator", "cleaned_operator"),
    ("plan_type", "cleaned_plan_type"),
    ("status", "cleaned_status"),
    ("device_brand", "cleaned_device_brand"),
    ("device_model", "cleaned_device_model"),
    ("credit_score", "cleaned_credit_score"),
    ("monthly_data_gb", "cleaned_monthly_data_gb"),
    ("monthly_bill_usd", "cleaned_monthly_bill_usd"),
    ("credit_limit", "cleaned_credit_limit"),
    ("data_usage_current_month", "cleaned_data_usage_current_month"),
    ("latitude", "cleaned_latitude"),
    ("longitude", "cleaned_longitude"),
    ("registration_date", "cleaned_registration_date"),
    ("last_payment_date", "cleaned_last_payment_date"),
)
DEFAULTED_COLUMNS = ("credit_score", "monthly_data_gb", "monthly_bill_usd", "credit_limit", "data_usage_current_month")


def column_quality_scorecard(raw: DataFrame, lookups: Lookups, params: RunParams) -> DataFrame:
    """Per source column: records, raw values missing, and present values the cleaning rejected.

    One aggregate computes every count in a single pass; the result is unpivoted to rows.
    """
    keyed = clean_record_key(raw, "record_uuid", KEY)
    cleaned = standardize_categories(clean_scalar_columns(keyed, params), lookups)
    aggs = [F.count("*").alias("rows")]
    for i, (src, dst) in enumerate(SCORECARD_COLUMNS):
        s = F.col(src)
        missing = s.isNull() | (trim_spaces(s) == "")
        if src in DEFAULTED_COLUMNS:
            rejected = ~missing & ~s.rlike(DECIMAL_NUMBER)
        else:
            rejected = ~missing & F.col(dst).isNull()
        aggs += [F.count_if(missing).alias(f"m{i}"), F.count_if(rejected).alias(f"r{i}")]
    agg = cleaned.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(src).alias("source_column"),
                F.col("rows").alias("rows"),
                F.col(f"m{i}").alias("raw_missing"),
                F.col(f"r{i}").alias("rejected"),
            )
            for i, (src, _) in enumerate(SCORECARD_COLUMNS)
        ]
    )
    return agg.select(F.inline(rows))
