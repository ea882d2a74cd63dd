"""Which contracted services go together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.nested import service_names
from ledgerline.plans.records import deduplicated

LEAST_SHARE = 100


def baskets(cleaned: DataFrame) -> DataFrame:
    """The set of services of each uniquely identified record that has any."""
    named = deduplicated(cleaned).select(F.array_distinct(service_names("contracted_services")).alias("items"))
    return named.filter(F.size("items") > 0)


def service_bundle_rules(cleaned: DataFrame) -> DataFrame:
    """Rules that records with a set of services also have one more, with support, confidence and lift.

    Every set of services that a hundredth of the baskets or more hold gives a rule for each of its services.
    Frequent-pattern growth finds the sets and counts them exactly, of any size.
    """
    held = baskets(cleaned).checkpoint()
    total = held.count()
    least = -(-total // LEAST_SHARE)
    # Half a basket less keeps the threshold clear of rounding: the miner takes it as a share and rounds up.
    mined = FPGrowth(itemsCol="items", minSupport=max(0.0, least - 0.5) / max(1, total)).fit(held).freqItemsets
    sets = mined.select(F.array_sort("items").alias("items"), "freq").checkpoint()
    rules = sets.filter(F.size("items") > 1).select("items", F.col("freq").alias("records"), F.explode("items").alias("consequent"))
    rules = rules.withColumn("others", F.array_remove("items", F.col("consequent")))
    antecedents = sets.select(F.col("items").alias("others"), F.col("freq").alias("with_others"))
    consequents = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("with_consequent"))
    counted = rules.join(antecedents, "others").join(consequents, "consequent")
    confidence = F.col("records") / F.col("with_others")
    return counted.select(
        F.array_join("others", ", ").alias("antecedent"),
        "consequent",
        "records",
        (F.col("records") / total).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("with_consequent") / total)).alias("lift"),
    )
