"""Flattening JSON arrays held as text: payment histories and service lists.

All operators here are per-row generators (``posexplode`` over ``array<variant>``) or array
higher-order functions, so they run inside the scan's stage and never shuffle; only
``join_strings_by_key`` groups, and it is fed rows already partitioned by the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.json import element_text, field_is_number, field_text, json_array
from ledgerline.functions.text import blank_to_null, capitalize_words, trim_spaces


def explode_payment_objects(df: DataFrame, column: str = "payment_history", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of the column's top-level JSON array, fields read as text.

    Output: the ``keep`` columns, ``element_index`` (0-based), ``date_text``, ``status_text``,
    ``amount_text`` and ``amount_is_number``. Rows whose text is not a JSON array, and empty
    arrays, give no rows; an element that is not an object gives a row of NULL fields.
    """
    exploded = df.select(*keep, F.posexplode(json_array(column)).alias("element_index", "element"))
    return exploded.select(
        *keep,
        F.col("element_index").cast("int").alias("element_index"),
        field_text(F.col("element"), "date").alias("date_text"),
        field_text(F.col("element"), "status").alias("status_text"),
        field_text(F.col("element"), "amount").alias("amount_text"),
        field_is_number(F.col("element"), "amount").alias("amount_is_number"),
    )


def service_text(element_text_col: Column) -> Column:
    """A service element's text without double quotes and backslashes, trimmed of spaces."""
    return trim_spaces(F.translate(element_text_col, '"\\', ""))


def service_name(text: Column) -> Column:
    """A stripped service text capitalised, or NULL when nothing is left."""
    return capitalize_words(blank_to_null(text))


def explode_service_names(df: DataFrame, column: str = "contracted_services", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per usable element of the column's JSON array: ``element_index`` and ``service``."""
    exploded = df.select(*keep, F.posexplode(json_array(column)).alias("element_index", "element"))
    texts = exploded.select(
        *keep,
        F.col("element_index").cast("int").alias("element_index"),
        service_text(element_text(F.col("element"))).alias("__text"),
    )
    named = texts.select(*keep, "element_index", service_name(F.col("__text")).alias("service"))
    return named.filter(F.col("service").isNotNull())


def service_names(column: Column | str) -> Column:
    """The row's usable service names in array order, as an array (empty when none).

    Each element is read and stripped once in an inner ``transform``; the outer one capitalises
    the already-stripped texts, so no element is decoded twice.
    """
    col = F.col(column) if isinstance(column, str) else column
    texts = F.transform(json_array(col), lambda e: service_text(element_text(e)))
    return F.filter(F.transform(texts, lambda t: service_name(t)), lambda s: s.isNotNull())


def joined_or_null(names: Column, sep: str = ", ") -> Column:
    """The array's elements joined with ``sep``, NULL when the array is empty.

    Pass a column computed in an earlier projection, so the array is built only once.
    """
    return F.when(F.size(names) > 0, F.array_join(names, sep))


def join_strings_by_key(df: DataFrame, key: str, position: str, value: str, out: str, sep: str = ", ") -> DataFrame:
    """One row per key: its values joined with ``sep`` in ``position`` order, duplicates kept."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col(position).alias("p"), F.col(value).alias("v"))))
    return df.groupBy(key).agg(F.array_join(F.transform(ordered, lambda s: s["v"]), sep).alias(out))


def split_and_unnest(df: DataFrame, column: str, out: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per ','-separated piece of the column, each trimmed of U+0020 spaces (blank kept)."""
    return df.select(*keep, F.explode(F.split(F.col(column), ",", -1)).alias("__piece")).select(
        *keep, trim_spaces(F.col("__piece")).alias(out)
    )
