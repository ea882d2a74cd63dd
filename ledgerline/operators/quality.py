"""Data-quality assertions that report failures as rows instead of stopping at the first one.

Each check is one aggregation over its table; a suite unions the per-rule results into one report
so every rule runs even when others fail.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyCheckFailed(RuntimeError):
    """Raised when a column meant to be a primary key holds NULL or repeated values."""


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, failures): the number of NULLs per listed column, from one aggregate."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("failures")) for i, c in enumerate(columns)])
    return agg.select(F.inline(pairs))


def repeated_values(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """(table_name, column_name, value, count) for non-NULL values on two or more rows."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("value")).agg(
        F.count("*").alias("count")
    )
    return counts.filter(F.col("count") > 1).select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "value", "count"
    )


def primary_key_check(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """One row: NULL keys, distinct keys held by two or more rows, and whether both are zero."""
    per_key = df.groupBy(F.col(column).alias("k")).agg(F.count("*").alias("n"))
    agg = per_key.agg(
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.count_if(F.col("k").isNotNull() & (F.col("n") > 1)).alias("duplicate_keys"),
    )
    return agg.select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        "null_keys",
        "duplicate_keys",
        ((F.col("null_keys") == 0) & (F.col("duplicate_keys") == 0)).alias("passed"),
    )


@dataclass(frozen=True)
class Rule:
    """One assertion: ``not_null`` or ``unique`` on a table's column."""

    table_name: str
    column_name: str
    rule: str


def run_suite(tables: dict[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """(table_name, column_name, rule, failures, passed) for every rule, failures reported not raised.

    ``not_null`` failures count NULL rows; ``unique`` failures count distinct non-NULL values
    held by more than one row. Rules on the same table share one not-null aggregate.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[str]] = {}
    for r in rules:
        if r.rule == "not_null":
            by_table.setdefault(r.table_name, []).append(r.column_name)
    for table, cols in by_table.items():
        parts.append(
            null_counts(tables[table], cols).select(
                F.lit(table).alias("table_name"), "column_name", F.lit("not_null").alias("rule"), "failures"
            )
        )
    for r in rules:
        if r.rule == "unique":
            dup = repeated_values(tables[r.table_name], r.table_name, r.column_name).agg(F.count("*").alias("failures"))
            parts.append(
                dup.select(
                    F.lit(r.table_name).alias("table_name"),
                    F.lit(r.column_name).alias("column_name"),
                    F.lit("unique").alias("rule"),
                    "failures",
                )
            )
        elif r.rule != "not_null":
            raise ValueError(f"unknown rule {r.rule}")
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("failures", F.col("failures").cast("long")).withColumn("passed", F.col("failures") == 0)
