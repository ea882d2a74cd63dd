"""Records as they are delivered over time: histories, stored tables kept up to date, and movements.

A delivery is all rows of one ``delivered_on``. A record that a delivery leaves out is unchanged.
Every table here is a single pass over all deliveries: what applying them one after another would
give comes from windows over each key's deliveries. Exact copies are collapsed first, in an
aggregation that combines map-side, so a window sees a key's distinct versions and no copies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.dates import year_month
from ledgerline.operators.records import clean_record_key
from ledgerline.plans.gold import Gold
from ledgerline.plans.params import RunParams
from ledgerline.plans.records import CUSTOMER_360_ATTRIBUTES, PAYMENT_SUMMARY_COLUMNS, summarized
from ledgerline.plans.refresh import stage_gold, stage_silver
from ledgerline.plans.silver import KEY, SILVER_COLUMNS, clean_keyed, payment_rows
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import RAW_SCHEMA, Lookups

DELIVERY_SCHEMA = T.StructType([*RAW_SCHEMA.fields, T.StructField("delivered_on", T.DateType())])
DAY = "delivered_on"
#: The columns that tell one version of a stored record from another: all but the audit columns.
COMPARED = SILVER_COLUMNS[:-2]
VERSION_COLUMNS = (*CUSTOMER_360_ATTRIBUTES[1:], "services_list", *PAYMENT_SUMMARY_COLUMNS)
CHANGES = ("inserted", "updated", "unchanged", "conflicting")
LOG_SCHEMA = f"{DAY} date, received long, rejected long, " + ", ".join(f"{c} long" for c in CHANGES)


def cleaned_deliveries(raw: DataFrame, lookups: Lookups, params: RunParams) -> DataFrame:
    """Distinct cleaned rows of each delivery: the 23 silver columns and ``delivered_on``."""
    cleaned = clean_keyed(clean_record_key(raw, "record_uuid", KEY), lookups, params, keep=(DAY,))
    return cleaned.distinct()


def version_history(cleaned: DataFrame, params: RunParams) -> DataFrame:
    """One row per key, version and unbroken range of the key's deliveries that carry it.

    A version is the record's attributes, service list and payment summary. ``valid_to`` is the
    key's next delivery without it, NULL while there is none. ``conflicting``: some delivery in the
    range also carries another version of the key.
    """
    version = F.struct(*VERSION_COLUMNS).alias("version")
    carried = summarized(cleaned, params, keep=(DAY,)).select(KEY, DAY, version).distinct()
    in_order = Window.partitionBy(KEY).orderBy(DAY)
    days = carried.groupBy(KEY, DAY).agg((F.count("*") > 1).alias("disputed"))
    days = days.select(KEY, DAY, "disputed", F.row_number().over(in_order).alias("number"), F.lead(DAY).over(in_order).alias("next_day"))
    # Within an unbroken range, the delivery's number and the version's grow together.
    nth = F.row_number().over(Window.partitionBy(KEY, "version").orderBy(DAY))
    ranges = carried.join(days, [KEY, DAY]).withColumn("unbroken", F.col("number") - nth)
    found = ranges.groupBy(KEY, "version", "unbroken").agg(
        F.min(DAY).alias("valid_from"), F.max_by("next_day", DAY).alias("valid_to"), F.bool_or("disputed").alias("conflicting")
    )
    return found.select(KEY, "valid_from", "valid_to", "conflicting", "version.*")


def subscriber_movements(history: DataFrame, last_delivery: dt.date) -> DataFrame:
    """Each operator's active records from month to month: who joined, left or switched.

    ``history`` is ``version_history``. A record is active at a month's end if exactly one version is
    valid on the last day, and that version is active. Each version names the months whose ends it
    covers, and each active record counts for its month and the next one, so no calendar is joined.
    """
    last_month = F.lit(last_delivery.replace(day=1))
    since = F.trunc("valid_from", "month")
    until = F.coalesce(F.add_months(F.trunc("valid_to", "month"), -1), last_month)
    months = F.explode(F.sequence(since, until, F.expr("interval 1 month"))).alias("month")
    held = F.struct((F.col("cleaned_status") == "Active").alias("active"), F.col("cleaned_operator").alias("operator"))
    at_end = history.filter(since <= until).select(KEY, months, held.alias("held")).groupBy(KEY, "month").agg(F.count("*").alias("versions"), F.first("held").alias("held"))
    active = at_end.filter("versions = 1 and held.active").select(KEY, "month", F.struct("held.operator").alias("operator"))

    absent = F.lit(None).cast(active.schema["operator"].dataType)
    opening = active.select(KEY, F.add_months("month", 1).alias("month"), F.col("operator").alias("was"), absent.alias("now")).filter(F.col("month") <= last_month)
    both = opening.union(active.select(KEY, "month", absent, "operator")).groupBy(KEY, "month").agg(F.max("was").alias("was"), F.max("now").alias("now"))

    def seen(operator: str, **counts: Column) -> Column:
        names = ("opening", "joined", "switched_in", "departed", "switched_out", "closing")
        return F.struct(F.col(f"{operator}.operator").alias("cleaned_operator"), *(counts.get(n, F.lit(False)).cast("long").alias(n) for n in names))

    was, now = F.col("was"), F.col("now")
    stayed = was.eqNullSafe(now)
    before = seen("was", opening=F.lit(True), departed=now.isNull(), switched_out=now.isNotNull() & ~stayed)
    after = seen("now", closing=F.lit(True), joined=was.isNull(), switched_in=was.isNotNull() & ~stayed)
    sides = F.array_compact(F.array(F.when(was.isNotNull(), before), F.when(now.isNotNull(), after)))
    moves = both.select("month", F.inline(sides))
    counts = [c for c in moves.columns if c not in ("month", "cleaned_operator")]
    return moves.groupBy(year_month("month").alias("month"), "cleaned_operator").agg(*(F.sum(c).alias(c) for c in counts))


def per_key(cleaned: DataFrame) -> DataFrame:
    """One row per key and delivery: how many versions it brought, and one of them as a struct ``row``."""
    row = F.struct(F.struct(*COMPARED[1:]).alias("facts"), *SILVER_COLUMNS[-2:])
    return cleaned.groupBy(KEY, DAY).agg(F.count("*").alias("versions"), F.first(row).alias("row"))


def plan_at_payment(cleaned: DataFrame, params: RunParams) -> DataFrame:
    """The plan and operator that each payment's record had on the day it paid.

    Deliveries that bring a key in conflicting versions change nothing. The payments are those of the key's last
    version; they and the versions are laid out on one time line per key, where
    each payment sees the last version before it.
    """
    stored = per_key(cleaned).filter("versions = 1").select(KEY, DAY, "row.facts.*")
    latest = stored.groupBy(KEY).agg(F.max_by("payment_history", DAY).alias("payment_history"))
    paid = payment_rows(latest, params, keep_index=True).filter("payment_date is not null")
    held = F.struct("cleaned_plan_type", "cleaned_operator").alias("held")
    changes = stored.select(KEY, F.col(DAY).alias("payment_date"), held)
    line = changes.unionByName(paid.drop("payment_status"), allowMissingColumns=True)
    # On the same day, the delivery comes first: it has no element_index.
    so_far = Window.partitionBy(KEY).orderBy("payment_date", F.col("element_index").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    found = line.withColumn("held", F.last("held", ignorenulls=True).over(so_far)).filter("element_index is not null")
    return found.select(KEY, "element_index", "payment_date", "payment_amount", "held.cleaned_plan_type", "held.cleaned_operator", F.col("held").isNotNull().alias("known"))


def apply_deliveries(store: TableStore, raw: DataFrame, lookups: Lookups, params: RunParams) -> DataFrame:
    """Bring a store's silver and gold tables up to date with the deliveries it has not seen; returns its delivery log.

    A key's row replaces the stored one, unless the delivery brings several versions of the key:
    those go to ``quarantine`` and the stored row stays. All tables, the quarantine and the log
    change in one commit, so a stopped run leaves the store as it was and the next one applies the
    same deliveries. However many deliveries are waiting, they are applied in one pass.

    Raises ``ValueError`` if there are rows of a delivery older than the last one applied and not in the log.
    """
    seen = [r[DAY] for r in store.read("deliveries", "log").select(DAY).collect()] if store.holds("deliveries", "log") else []
    days = [r[DAY] for r in raw.select(DAY).distinct().collect()]
    waiting = sorted(set(days) - set(seen))
    if seen and waiting and waiting[0] < max(seen):
        raise ValueError(f"the delivery of {waiting[0]} comes after that of {max(seen)} was applied")
    if not waiting:
        return store.read("deliveries", "log") if seen else store.spark.createDataFrame([], LOG_SCHEMA)
    new = raw.filter(F.col(DAY) >= waiting[0])
    cleaned = store.stage(cleaned_deliveries(new, lookups, params), "deliveries", "cleaned")
    brought = per_key(cleaned)
    accepted = brought.filter("versions = 1").select(KEY, DAY, "row")
    steps = accepted
    if seen:
        row = F.struct(F.struct(*COMPARED[1:]).alias("facts"), *SILVER_COLUMNS[-2:]).alias("row")
        steps = accepted.union(store.read("silver", "silver_cleaned_customers").select(KEY, F.lit(max(seen)).alias(DAY), row))

    earlier = F.lag("row").over(Window.partitionBy(KEY).orderBy(DAY))
    change = F.when(F.col("earlier").isNull(), "inserted").when(F.col("earlier.facts").eqNullSafe(F.col("row.facts")), "unchanged").otherwise("updated")
    changes = steps.withColumn("earlier", earlier).filter(F.col(DAY) >= waiting[0]).select(DAY, change.alias("change"))
    changes = changes.union(brought.filter("versions > 1").select(DAY, F.lit("conflicting")))
    usable = clean_record_key(new.select(DAY, "record_uuid")).groupBy(DAY).agg(F.count("*").alias("usable"))
    received = new.groupBy(DAY).agg(F.count("*").alias("received")).join(usable, DAY, "left")
    log = received.join(changes.groupBy(DAY).pivot("change", list(CHANGES)).count(), DAY, "left").fillna(0)
    log = log.select(DAY, "received", (F.col("received") - F.col("usable")).alias("rejected"), *CHANGES)

    latest = steps.groupBy(KEY).agg(F.max_by("row", DAY).alias("row")).select(KEY, "row.facts.*", *(f"row.{c}" for c in SILVER_COLUMNS[-2:]))
    conflicting = cleaned.join(brought.filter("versions > 1").select(KEY, DAY), [KEY, DAY], "left_semi").select(*SILVER_COLUMNS, DAY)
    if seen:
        log = store.read("deliveries", "log").union(log)
        conflicting = store.read("deliveries", "quarantine").union(conflicting)
    stage_gold(store, Gold(stage_silver(store, latest, params)))
    store.stage(conflicting, "deliveries", "quarantine")
    store.stage(log, "deliveries", "log")
    store.commit()
    return store.read("deliveries", "log")
