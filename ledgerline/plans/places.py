"""Finding a record's city from its coordinates."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import title
from ledgerline.plans.records import deduplicated
from ledgerline.plans.silver import KEY

EARTH_KM = 6371.0
POSITION = ("cleaned_latitude", "cleaned_longitude")
#: Values are counted in steps of this many degrees before those around the middle are ranked.
STEP = 0.01


def medians(rows: DataFrame, group: str, value: str) -> DataFrame:
    """(group, value): the exact median of each group, the mean of the middle two for an even number.

    Counts of distinct values, then of steps of values, tell in which steps the middle ranks lie; only
    the values there are ranked. So a group of any size takes no more than a few thousand rows in one task.
    """
    counted = rows.groupBy(group, value).agg(F.count("*").alias("rows")).withColumn("step", F.floor(F.col(value) / STEP))
    steps = counted.groupBy(group, "step").agg(F.sum("rows").alias("in_step"))
    below = Window.partitionBy(group).orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    steps = steps.withColumns({"up_to": F.sum("in_step").over(below), "total": F.sum("in_step").over(Window.partitionBy(group))})
    low, high = F.floor((F.col("total") + 1) / 2), F.floor((F.col("total") + 2) / 2)
    steps = steps.filter((F.col("up_to") >= low) & (F.col("up_to") - F.col("in_step") < high))
    inside = Window.partitionBy(group, "step").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.join(steps, [group, "step"]).withColumn("last", F.col("up_to") - F.col("in_step") + F.sum("rows").over(inside))
    covers = [(F.col("last") >= rank) & (F.col("last") - F.col("rows") < rank) for rank in (low, high)]
    return ranked.groupBy(group).agg(((F.max(F.when(covers[0], F.col(value))) + F.max(F.when(covers[1], F.col(value)))) / 2).alias(value))


def great_circle_km(latitude: Column, longitude: Column, to_latitude: float, to_longitude: float) -> Column:
    """Distance on a sphere, by the haversine formula."""
    across = F.pow(F.sin(F.radians(latitude - to_latitude) / 2), 2)
    along = F.pow(F.sin(F.radians(longitude - to_longitude) / 2), 2)
    half = across + F.cos(F.radians(latitude)) * math.cos(math.radians(to_latitude)) * along
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def city_from_coordinates(cleaned: DataFrame, cities: DataFrame) -> DataFrame:
    """The nearest known city of each record that has a usable position but no known city.

    ``cities`` is the lookup of cities and their countries, a short list kept by hand. A city's centre is the median position of the
    records in it. The centres go into the query as constants, so each record is judged where it is read.
    """
    latitude, longitude = map(F.col, POSITION)
    usable = latitude.between(-90, 90) & longitude.between(-180, 180) & ((latitude != 0) | (longitude != 0))
    kept = deduplicated(cleaned).filter(usable).select(KEY, "cleaned_city", *POSITION)
    known = cities.select("city", "correct_country", title("city").alias("cleaned_city"))
    inside = kept.join(known.select("cleaned_city").distinct(), "cleaned_city")
    centres = known.join(medians(inside, "cleaned_city", POSITION[0]), "cleaned_city").join(medians(inside, "cleaned_city", POSITION[1]), "cleaned_city")
    found = [
        F.struct(great_circle_km(latitude, longitude, c[POSITION[0]], c[POSITION[1]]).alias("km"), F.lit(c["city"]).alias("city"), F.lit(c["correct_country"]).alias("country"))
        for c in centres.collect()
    ]
    nearest = F.array_min(F.array(*found)) if found else F.lit(None).cast("struct<km:double,city:string,country:string>")
    lost = kept.join(known.select("cleaned_city").distinct(), "cleaned_city", "left_anti")
    named = lost.withColumn("nearest", nearest).filter("nearest is not null")
    return named.select(KEY, "cleaned_city", F.col("nearest.city").alias("nearest_city"), F.col("nearest.country").alias("correct_country"), F.col("nearest.km").alias("distance_km"))
