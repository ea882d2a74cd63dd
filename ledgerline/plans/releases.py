"""Releasing new value lookups: rebuild every table under them, see what changes, publish all at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.gold import Gold
from ledgerline.plans.params import RunParams
from ledgerline.plans.refresh import GOLD_TABLES, SILVER_TABLES, stage_gold, stage_silver, with_stored_weights
from ledgerline.plans.silver import cleaned_records
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import VALUE_LOOKUPS, Lookups

TABLES = [*(("silver", name) for name in SILVER_TABLES), *(("gold", name) for name in GOLD_TABLES)]


def extended_lookups(lookups: Lookups, suggestions: DataFrame) -> Lookups:
    """The lookups with a row for each suggestion (column_name, value, suggestion)."""
    added = {
        name: lookups.table(name).unionByName(suggestions.filter(F.col("column_name") == column).select(F.col("value").alias("dirty_value"), F.col("suggestion").alias("clean_value")))
        for name, column in VALUE_LOOKUPS
    }
    return Lookups(lookups.tables | added)


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: both tables' row counts, and how many rows of each have no counterpart in the other.

    Equal rows, NULL equal to NULL, pair off one to one. They are counted on both sides in one aggregation, in which
    a digest of 128 bits stands for a row, so that wide rows needn't travel.
    """
    # Hash functions pass over NULL, so each value is followed by whether it is one.
    values = [v for c in before.columns for v in (F.col(c), F.col(c).isNull())]
    digest = [F.xxhash64(F.lit(seed), *values).alias(f"__digest_{seed}") for seed in (1, 2)]
    before, after = before.select(*digest), after.select(*digest)
    sides = before.withColumns({"__before": F.lit(1), "__after": F.lit(0)}).unionByName(after.withColumns({"__before": F.lit(0), "__after": F.lit(1)}))
    counts = sides.groupBy(*before.columns).agg(F.sum("__before").alias("__before"), F.sum("__after").alias("__after"))
    gone = F.greatest(F.col("__before") - F.col("__after"), F.lit(0))
    come = F.greatest(F.col("__after") - F.col("__before"), F.lit(0))
    sums = {"rows_before": F.col("__before"), "rows_after": F.col("__after"), "removed": gone, "added": come}
    return counts.agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(n) for n, c in sums.items()))


def release_lookups(store: TableStore, raw: DataFrame, lookups: Lookups, suggestions: DataFrame, params: RunParams) -> DataFrame:
    """Rebuild the silver and gold tables under lookups extended by ``suggestions``; returns what changed, table by table.

    The tables under the present lookups are built and published first. The new ones, the
    extended lookups and the report follow in one commit: readers see all of the old tables or all of the new. A run
    stopped before it leaves the old ones, and ``store.roll_back()`` brings them back after it.
    """
    def build(known: Lookups) -> dict[tuple[str, str], DataFrame]:
        stage_gold(store, Gold(with_stored_weights(store, stage_silver(store, cleaned_records(raw, known, params), params))))
        return {table: store.read_staged(*table) for table in TABLES}

    before = build(lookups)
    for name, table in lookups.tables.items():
        store.stage(table, "lookups", name)
    store.commit()
    extended = extended_lookups(lookups, suggestions)
    stored = Lookups({name: store.stage(table, "lookups", name) for name, table in extended.tables.items()})
    after = build(stored)
    changes = (row_changes(before[t], after[t]).select(F.lit(t[1]).alias("table_name"), "*") for t in TABLES)
    store.stage(reduce(DataFrame.unionAll, changes), "releases", "changes")
    store.commit()
    return store.read("releases", "changes")
