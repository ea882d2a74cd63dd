"""Generic data-profiling operators, usable on any table and column.

Frequency profiles unpivot several columns into (column_name, value) pairs so one scan and one
aggregation serve them all; aggregations combine map-side, so a hot value (one account holding a
tenth of the rows) only ever ships one partial count per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.dates import as_of_literal, parse_iso_date
from ledgerline.functions.text import trim_spaces


def row_count(df: DataFrame, table_name: str) -> DataFrame:
    """One row: the table's name and its number of rows."""
    return df.agg(F.count("*").alias("total_rows")).select(F.lit(table_name).alias("table_name"), "total_rows")


def columns_profile(spark: SparkSession, df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: name, lower-case type name, 1-based position and the column count."""
    fields = df.schema.fields
    rows = [(table_name, f.name, f.dataType.simpleString(), i + 1, len(fields)) for i, f in enumerate(fields)]
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("data_type", T.StringType()),
            T.StructField("ordinal_position", T.IntegerType()),
            T.StructField("total_columns", T.IntegerType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def key_completeness(df: DataFrame, table_name: str, record_key: str, customer_key: str) -> DataFrame:
    """Rows, distinct non-NULL values and non-NULL values of two candidate keys, in one aggregate."""
    return df.agg(
        F.count("*").alias("total_rows"),
        F.count_distinct(customer_key).alias("unique_customer_ids"),
        F.count(customer_key).alias("non_null_customer_ids"),
        F.count_distinct(record_key).alias("unique_record_uuids"),
        F.count(record_key).alias("non_null_record_uuids"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def unpivot_values(df: DataFrame, columns: Sequence[str], value: Callable[[Column], Column] | None = None) -> DataFrame:
    """(column_name, value) for every row and listed column; ``value`` may transform the text."""
    fn = value or (lambda c: c)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), fn(F.col(c)).cast("string").alias("value")) for c in columns])
    return df.select(F.inline(pairs))


def value_frequencies(df: DataFrame, columns: Sequence[str], value: Callable[[Column], Column] | None = None) -> DataFrame:
    """Rows per (column_name, value), NULL being its own value; ordered by column, count descending."""
    counts = unpivot_values(df, columns, value).groupBy("column_name", "value").agg(F.count("*").alias("count"))
    return counts.orderBy("column_name", F.desc("count"))


def duplicate_values(df: DataFrame, columns: Sequence[str], include_null: bool = True) -> DataFrame:
    """(key_column, key_value, count) for values held by more than one row.

    With ``include_null`` a NULL shared by several rows is reported like any value; without it
    NULLs are ignored, as a uniqueness rule does.
    """
    pairs = unpivot_values(df, columns).withColumnRenamed("column_name", "key_column").withColumnRenamed("value", "key_value")
    if not include_null:
        pairs = pairs.filter(F.col("key_value").isNotNull())
    counts = pairs.groupBy("key_column", "key_value").agg(F.count("*").alias("count"))
    return counts.filter(F.col("count") > 1)


def city_country_conflicts(df: DataFrame, city: Column, country: Column, table_name: str) -> DataFrame:
    """Lower-cased (city, country) pairs of cities seen with two or more countries (NULL included).

    Rows with a NULL city are dropped. The pair counts are small, so the per-city window after
    the aggregation only reorganises already-reduced data.
    """
    pairs = df.select(F.lower(city).alias("city_lc"), F.lower(country).alias("country_lc")).filter(
        F.col("city_lc").isNotNull()
    )
    counts = pairs.groupBy("city_lc", "country_lc").agg(F.count("*").alias("count"))
    with_n = counts.withColumn("__countries", F.count("*").over(Window.partitionBy("city_lc")))
    return (
        with_n.filter(F.col("__countries") >= 2)
        .select(F.lit(table_name).alias("table_name"), "city_lc", "country_lc", "count")
        .orderBy("table_name", "city_lc", F.desc("count"))
    )


def malformed_dates(df: DataFrame, key: str, column: str) -> DataFrame:
    """Rows whose date text is NULL, blank, '--' or not shaped ``____-__-__`` (shape only)."""
    d = F.col(column)
    shaped = (F.length(d) == 10) & (F.substring(d, 5, 1) == "-") & (F.substring(d, 8, 1) == "-")
    bad = d.isNull() | (trim_spaces(d) == "") | (d == "--") | ~shaped
    return df.filter(bad).select(key, column)


def missing_values(df: DataFrame, key: str, column: str) -> DataFrame:
    """Rows whose column is NULL."""
    return df.filter(F.col(column).isNull()).select(key, column)


def future_dates(df: DataFrame, key: str, column: str, as_of) -> DataFrame:
    """Rows whose well-formed, real date lies after ``as_of``."""
    return df.filter(parse_iso_date(column) > as_of_literal(as_of)).select(key, column)


def non_integer_text(df: DataFrame, key: str, column: str) -> DataFrame:
    """Rows whose value is present but not made only of ASCII digits (checked as text)."""
    c = F.col(column).cast("string")
    return df.filter(c.isNotNull() & ~c.rlike(r"\A[0-9]+\z")).select(key, column)


def array_like_text(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Rows where any listed text column begins with '['."""
    cond = None
    for c in columns:
        x = F.coalesce(F.col(c).startswith("["), F.lit(False))
        cond = x if cond is None else cond | x
    return df.filter(cond).select(key, *columns)
