"""Loading one run's inputs and lazily derived layers from a dataset folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerline.functions.json import enable_last_duplicate_key_wins
from ledgerline.plans.gold import Gold
from ledgerline.plans.params import RunParams
from ledgerline.plans.silver import Silver
from ledgerline.sources.tables import load_lookups, read_raw


def load_silver(spark: SparkSession, base: str, params: RunParams) -> Silver:
    """The silver layer over the bronze records and lookups stored in folder ``base``."""
    enable_last_duplicate_key_wins(spark)
    return Silver(read_raw(spark, base), load_lookups(spark, base), params)


def load_gold(spark: SparkSession, base: str, params: RunParams) -> Gold:
    """The gold layer over the bronze records and lookups stored in folder ``base``."""
    return Gold(load_silver(spark, base, params))
