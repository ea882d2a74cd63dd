"""Questions about single payments of uniquely identified records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import year_month
from ledgerline.functions.json import field_text, json_array
from ledgerline.functions.numbers import rounded_ratio
from ledgerline.functions.text import title
from ledgerline.plans.params import RunParams
from ledgerline.plans.records import deduplicated
from ledgerline.plans.silver import KEY, Parts, payment_rows

LOG_SKETCH_SIZE = 14


def payment_anomalies(cleaned: DataFrame | Parts, params: RunParams) -> DataFrame:
    """Payments above twice or below half of the median of what the record paid in the six months before.

    Payments of 0 and those without a date don't count, nor do those of records with conflicting versions. At
    least three earlier payments are needed.
    """
    paid = payment_rows(deduplicated(cleaned), params, keep_index=True).filter("payment_date is not null and payment_amount > 0")
    recent = "partition by cleaned_record_uuid order by payment_date range between interval 6 months preceding and current row"
    listed = F.expr(f"collect_list(struct(payment_date as day, payment_amount as amount)) over ({recent})")
    before = F.filter("recent", lambda p: p["day"] < F.col("payment_date"))
    earlier = paid.withColumn("recent", listed).withColumn("earlier", F.array_sort(F.transform(before, lambda p: p["amount"])))
    count = F.size("earlier")
    middle = [F.get("earlier", F.floor((count + extra) / 2).cast("int") - 1) for extra in (1, 2)]
    judged = earlier.filter(count >= 3).withColumn("usual_amount", ((middle[0] + middle[1]) / 2).cast("decimal(20,3)"))
    odd = (F.col("payment_amount") > 2 * F.col("usual_amount")) | (2 * F.col("payment_amount") < F.col("usual_amount"))
    return judged.filter(odd).select(KEY, "element_index", "payment_date", "payment_amount", count.cast("long").alias("earlier_payments"), "usual_amount")


def payment_status_mix(cleaned: DataFrame) -> DataFrame:
    """How many payments each operator has in each status, and their share of all its payments.

    A payment belongs to the operator of the record row that holds it, so a repeated key moves none.
    """
    versions = cleaned.groupBy("cleaned_operator", "payment_history").agg(F.count("*").alias("copies"))
    elements = versions.select("cleaned_operator", "copies", F.explode(json_array("payment_history")).alias("element"))
    status = title(field_text(F.col("element"), "status")).alias("payment_status")
    counts = elements.select("cleaned_operator", "copies", status).groupBy("cleaned_operator", "payment_status").agg(F.sum("copies").alias("payments"))
    total = F.sum("payments").over(Window.partitionBy("cleaned_operator"))
    return counts.withColumn("share_pct", rounded_ratio(F.col("payments") * 100, total, 2, "decimal(5,2)"))


def monthly_customer_sketches(cleaned: DataFrame, params: RunParams) -> DataFrame:
    """(month, sketch): a summary of fixed size of the customers who paid something in each month."""
    known = cleaned.filter("cleaned_customer_id is not null").select(F.col("cleaned_customer_id").cast("string").alias(KEY), "payment_history").distinct()
    paid = payment_rows(known, params).filter("payment_date is not null and payment_amount > 0")
    return paid.groupBy(year_month("payment_date").alias("month")).agg(F.hll_sketch_agg(KEY, F.lit(LOG_SKETCH_SIZE)).alias("sketch"))


def customers_by_span(sketches: DataFrame) -> DataFrame:
    """The estimated number of distinct customers from any month to any later one, from the monthly sketches alone."""
    firsts = sketches.agg(F.array_sort(F.collect_list("month")).alias("firsts"))
    months = [m for row in firsts.collect() for m in row["firsts"]]
    spans = sketches.select(F.explode(F.lit(months).cast("array<string>")).alias("first_month"), F.col("month").alias("last_month"), "sketch").filter("first_month <= last_month")
    merged = F.expr("hll_union_agg(sketch) over (partition by first_month order by last_month rows between unbounded preceding and current row)")
    return spans.select("first_month", "last_month", F.hll_sketch_estimate(merged).alias("approx_customers"))
