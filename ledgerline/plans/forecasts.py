"""Forecasts of new customers, with a held-out year that shows how far to trust them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import year_month

#: Years of history that a forecast may average over.
YEARS = (1, 2, 3)


def acquisition_forecast(trends: DataFrame, as_of: dt.date) -> DataFrame:
    """New customers expected per operator and month, for the year up to ``as_of`` and for the year after it.

    ``trends`` has new_customers per registration_month and operator. A forecast is the operator's mean
    over the last one to three years, of all months or of the same calendar month. Which of these a year's
    forecast takes is decided by how well each would have done in the year before, over all
    operators. So the held-out year learns only from months before it, as the coming year does.
    """
    coming = F.add_months(F.trunc(F.lit(as_of), "month"), 1)
    origins = F.explode(F.array(*(F.add_months(coming, -12 * back) for back in (2, 1, 0)))).alias("origin")
    history = trends.select(F.to_date("registration_month", "yyyy-MM").alias("seen"), F.struct("cleaned_operator").alias("operator"), "new_customers")
    past = history.select("*", origins).filter("seen < origin")
    age = F.months_between("origin", "seen").cast("int")  # 1 for the month just before the forecast's first
    months = F.explode(F.sequence(F.lit(0), F.lit(11))).alias("ahead")
    kinds = []
    for years in YEARS:
        recent = age <= 12 * years
        kinds.append(F.when(recent, F.col("new_customers") / (12.0 * years)).otherwise(0.0).alias(f"all_{years}"))
        kinds.append(F.when(recent & (F.pmod(age + F.col("ahead"), F.lit(12)) == 0), F.col("new_customers") / float(years)).otherwise(0.0).alias(f"same_{years}"))
    ways = [f"{kind}_{years}" for years in YEARS for kind in ("all", "same")]
    forecasts = past.select("*", months).select("origin", "operator", "ahead", *kinds).groupBy("origin", "operator", "ahead").agg(*(F.sum(w).alias(w) for w in ways))
    forecasts = forecasts.withColumn("seen", F.add_months("origin", F.col("ahead")))
    compared = forecasts.join(history, ["operator", "seen"], "left").withColumn("actual", F.coalesce("new_customers", F.lit(0)))

    errors = compared.filter(F.col("origin") < coming).groupBy(F.add_months("origin", 12).alias("origin"))
    scored = errors.agg(F.array_min(F.array(*(F.struct(F.round(F.sum(F.abs(F.col(w) - F.col("actual"))), 6).alias("error"), F.lit(i).alias("way")) for i, w in enumerate(ways)))).alias("best"))
    chosen = compared.filter(F.col("origin") >= F.add_months(coming, -12)).join(scored, "origin", "left")
    held_out = F.col("origin") < coming
    seasonal = F.lit(ways.index("same_1"))  # where there is no year before to judge by
    return chosen.select(
        year_month("seen").alias("month"),
        "operator.cleaned_operator",
        held_out.alias("held_out"),
        F.when(held_out, F.col("actual")).alias("actual"),
        F.get(F.array(*ways), F.coalesce("best.way", seasonal)).alias("forecast"),
    )
