"""Bounded-error estimates for large data: distinct counts, quantiles and heavy hitters.

* Distinct customers per country use HyperLogLog++ (``approx_count_distinct``): constant memory
  per group, mergeable partial sketches, so a country holding a third of all rows costs the same
  as a small one.
* Revenue quartiles use the Greenwald-Khanna sketch behind ``percentile_approx``; its rank error
  is at most n / accuracy.
* Frequent device models are found with an exact, map-side-combined count whose result is cut at
  the share threshold with a scalar subquery for the row total; only models above the threshold
  (at most 1 / threshold of them) leave the aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RELATIVE_SD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_customers_by_country(records: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL customer ids per country (relative standard error 1%).

    The cleaned records carry the same (country, customer id) pairs as the payment-grain
    summary, so the sketch reads them directly.
    """
    return records.groupBy("cleaned_country").agg(
        F.approx_count_distinct("cleaned_customer_id", RELATIVE_SD).alias("approx_customer_count")
    )


def approx_revenue_quantiles(revenue: DataFrame) -> DataFrame:
    """Estimated quartiles of per-record revenue for each plan type (actual values, not interpolated)."""
    q = F.percentile_approx(F.col("total_revenue").cast("double"), [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    agg = revenue.groupBy("cleaned_plan_type").agg(q.alias("q"))
    return agg.select("cleaned_plan_type", *[F.col("q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75"))])


def frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Values (NULL included) held by at least ``min_share`` of the rows, with their row counts."""
    total = df.agg(F.count("*")).scalar()
    counts = df.groupBy(column).agg(F.count("*").alias("approx_count"))
    return counts.filter(F.col("approx_count") >= total * F.lit(min_share))


def approx_top_device_models(records: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Handset models held by at least 2% of the cleaned records, with their counts."""
    return frequent_values(records, "cleaned_device_model", min_share)
