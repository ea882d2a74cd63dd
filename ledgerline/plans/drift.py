"""How each delivery's values differ from those of all earlier deliveries, column by column.

Rows are counted by column, value and delivery first, so everything after that grows with the
distinct values and not with the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TEXT_COLUMNS = ("cleaned_country", "cleaned_city", "cleaned_operator", "cleaned_plan_type", "cleaned_status", "cleaned_device_brand")
NUMBER_COLUMNS = ("cleaned_age", "cleaned_credit_score", "cleaned_monthly_data_gb", "cleaned_monthly_bill_usd", "cleaned_credit_limit", "cleaned_data_usage_current_month")


def value_counts(cleaned: DataFrame, day: str) -> DataFrame:
    """(day, column_name, text, number, rows): how often each delivery holds each value; NULL is a value."""
    texts = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text"), F.lit(None).cast("double").alias("number")) for c in TEXT_COLUMNS]
    numbers = [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("text"), F.col(c).cast("double").alias("number")) for c in NUMBER_COLUMNS]
    held = cleaned.select(F.col(day).alias("day"), F.inline(F.array(*texts, *numbers)))
    return held.groupBy("day", "column_name", "text", "number").agg(F.count("*").alias("rows"))


def compared_with_earlier(counts: DataFrame) -> DataFrame:
    """(day, column_name, text, number, now, earlier) for each value and every delivery from its first one on."""
    days = counts.select("day").distinct().agg(F.array_sort(F.collect_list("day")).alias("days"))
    later = counts.join(F.broadcast(days)).withColumn("at", F.explode(F.filter("days", lambda d: d >= F.col("day"))))
    here = F.col("at") == F.col("day")
    sums = (F.sum(F.when(condition, F.col("rows")).otherwise(0)) for condition in (here, ~here))
    found = later.groupBy(F.col("at").alias("day"), "column_name", "text", "number").agg(*(s.alias(n) for s, n in zip(sums, ("now", "earlier"), strict=True)))
    return found.join(F.broadcast(days)).filter(F.col("day") > F.get("days", F.lit(0))).drop("days")


def delivery_drift(cleaned: DataFrame, day: str) -> DataFrame:
    """One row per delivery after the first, and column: shares of NULLs, new values, and the drift from 0 to 1.

    The drift of texts is the total variation distance: the share of rows that would have to change their
    value. That of numbers is the Kolmogorov-Smirnov distance: the largest gap between the two
    cumulative distributions. To find it, running counts are taken within whole numbers, and over the whole numbers before.
    """
    compared = compared_with_earlier(value_counts(cleaned, day)).withColumn("known", F.coalesce("text", F.col("number").cast("string")).isNotNull())
    group = ["day", "column_name"]
    totals = compared.groupBy(*group).agg(
        *(F.sum(side).alias(f"{side}_rows") for side in ("now", "earlier")),
        *(F.coalesce(F.sum(F.when(F.col("known"), F.col(side))), F.lit(0)).alias(f"{side}_known") for side in ("now", "earlier")),
        F.count_if(F.col("known") & (F.col("earlier") == 0)).alias("new_values"),
    )
    stepped = compared.filter("known").withColumn("step", F.floor("number"))
    steps = stepped.filter("number is not null").groupBy(*group, "step").agg(F.sum("now").alias("now"), F.sum("earlier").alias("earlier"))
    before = Window.partitionBy(*group).orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.select(*group, "step", *(F.coalesce(F.sum(side).over(before), F.lit(0)).alias(f"{side}_before") for side in ("now", "earlier")))
    inside = Window.partitionBy(*group, "step").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    running = stepped.filter("number is not null").join(steps, [*group, "step"])
    running = running.select(*group, *((F.col(f"{side}_before") + F.sum(side).over(inside)).alias(side) for side in ("now", "earlier")), F.lit(True).alias("is_number"))
    gaps = running.union(stepped.filter("text is not null").select(*group, "now", "earlier", F.lit(False)))

    gap = F.abs(F.try_divide("now", "now_known") - F.try_divide("earlier", "earlier_known"))
    drifts = gaps.join(totals, group).groupBy(*group).agg(F.max(F.when(F.col("is_number"), gap)).alias("number"), F.sum(F.when(~F.col("is_number"), gap)).alias("text"))
    return totals.join(drifts, group, "left").select(
        F.col("day").alias(day),
        "column_name",
        (1 - F.col("now_known") / F.col("now_rows")).alias("null_share"),
        (1 - F.col("earlier_known") / F.col("earlier_rows")).alias("earlier_null_share"),
        "new_values",
        F.when((F.col("now_known") > 0) & (F.col("earlier_known") > 0), F.least(F.coalesce("number", F.col("text") / 2), F.lit(1.0))).alias("drift"),
    )
