"""Entity resolution: grouping record keys that belong to the same person or account.

Two record keys are linked when any of their rows share a customer id, a lower-cased e-mail, or
a phone number with at least seven digits (non-digits removed). Entities are the connected
components of those links, closed transitively; an entity is named after its smallest key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.numbers import MONEY_SUM, clean_customer_id
from ledgerline.functions.text import clean_email, title
from ledgerline.operators.graph import connected_components
from ledgerline.operators.records import clean_record_key, standardize_categories
from ledgerline.plans.silver import KEY
from ledgerline.sources.tables import RAW_COLUMNS, Lookups

MIN_PHONE_DIGITS = 7


def email_key() -> Column:
    return F.lower(clean_email("email"))


def phone_key() -> Column:
    """The phone number's digits, NULL if there are too few to tell people apart."""
    digits = F.regexp_replace(F.col("phone_number"), r"[^0-9]", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)


def link_edges(keyed: DataFrame) -> DataFrame:
    """(node, link) pairs: each row's record key and its typed link values."""
    links = F.array(
        F.concat(F.lit("id:"), clean_customer_id("customer_id").cast("string")),
        F.concat(F.lit("email:"), email_key()),
        F.concat(F.lit("phone:"), phone_key()),
    )
    return keyed.select(F.col(KEY).alias("node"), F.explode(links).alias("link")).filter(F.col("link").isNotNull())


def customer_entity_resolution(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """One row per record key: its entity (smallest key of its component) and the entity's size."""
    keyed = clean_record_key(raw, "record_uuid", KEY).select(KEY, "customer_id", "email", "phone_number")
    components = connected_components(spark, keyed.select(F.col(KEY).alias("node")), link_edges(keyed))
    sizes = components.groupBy("component").agg(F.count("*").alias("entity_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias(KEY), F.col("component").alias("entity_id"), "entity_size"
    )


#: What a master row says of an entity. The columns of a group come from the same rows.
MASTER_GROUPS = {"name": ("first_name", "last_name"), "email": ("email",), "phone": ("phone",), "place": ("country", "city")}


def customer_master(entities: DataFrame, raw: DataFrame, lookups: Lookups, c360: DataFrame) -> DataFrame:
    """One row per entity of ``entities`` (``customer_entity_resolution``) with what most of its records say.

    Exact copies of a raw row count once. Of each group of columns the entity gets the combination that
    most of its rows hold; one with a NULL only if it has none without. Ties go to the smallest.
    ``total_paid`` adds up the entity's records in ``c360``.

    Each combination is counted before an entity's combinations are compared, and both steps
    combine map-side, so an entity may hold a third of all rows.
    """
    rows = standardize_categories(clean_record_key(raw.select(*RAW_COLUMNS).distinct(), "record_uuid", KEY), lookups)
    said = {
        "first_name": title("first_name"), "last_name": title("last_name"), "email": email_key(), "phone": phone_key(),
        "country": F.col("cleaned_country"), "city": F.col("cleaned_city"),
    }
    none = F.lit(None).cast("string")
    groups = F.array(*(F.struct(F.lit(g).alias("part"), said[c[0]].alias("first"), (said[c[1]] if len(c) > 1 else none).alias("second")) for g, c in MASTER_GROUPS.items()))
    owned = rows.select(KEY, groups.alias("groups")).join(entities.select(KEY, "entity_id"), KEY).select("entity_id", F.inline("groups"))
    counts = owned.groupBy("entity_id", "part", "first", "second").agg(F.count("*").alias("rows"))
    pairs = F.col("part").isin([g for g, c in MASTER_GROUPS.items() if len(c) > 1])
    incomplete = F.col("first").isNull() | (pairs & F.col("second").isNull())
    rank = F.struct(incomplete.alias("incomplete"), (-F.col("rows")).alias("fewest"), F.col("first").isNull().alias("no_first"), "first", F.col("second").isNull().alias("no_second"), "second")
    best = counts.groupBy("entity_id").agg(*(F.min(F.when(F.col("part") == g, rank)).alias(g) for g in MASTER_GROUPS))

    paid = entities.join(c360.select(KEY, "total_paid"), KEY, "left").groupBy("entity_id").agg(F.count("*").alias("records"), F.sum("total_paid").alias("paid"))
    total = F.coalesce("paid", F.lit(0)).cast(MONEY_SUM).alias("total_paid")
    columns = [F.col(f"{g}.{at}").alias(c) for g, own in MASTER_GROUPS.items() for c, at in zip(own, ("first", "second"), strict=False)]
    return paid.join(best, "entity_id").select("entity_id", "records", total, *columns)
