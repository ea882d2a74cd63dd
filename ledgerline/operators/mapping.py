"""The lookup join that corrects countries.

It is a left equi-join to a small lookup, so every input row survives exactly once
(lookup keys are unique). While a lookup's size estimate stays under the broadcast threshold the
planner broadcasts it, which keeps the whole cleaning projection in one pipelined stage with no
shuffle; past the threshold it falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def correct_country_from_city(df: DataFrame, city: str, country: str, lookup: DataFrame, out: str) -> DataFrame:
    """Take the country a known city lies in, else keep ``country``; the lookup value is used as stored."""
    key, fixed = f"__{out}_city", f"__{out}_country"
    lk = lookup.select(F.col("city").alias(key), F.col("correct_country").alias(fixed))
    joined = df.join(lk, F.col(city) == F.col(key), "left")
    return joined.withColumn(out, F.coalesce(F.col(fixed), F.col(country))).drop(key, fixed)

