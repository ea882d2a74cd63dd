"""JSON helpers over text columns, built on Spark's variant type.

``from_json`` with a struct schema is not used for the nested columns: it wraps a lone object
into an array, gives NULL for a whole array when one element has another shape, and re-spells
numbers. Parsing to ``variant`` and casting to ``array<variant>`` keeps every element as it is.

A JSON object that repeats a field keeps the last value only when the session sets
``spark.sql.variant.allowDuplicateKeys``; ``enable_last_duplicate_key_wins`` does that.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def enable_last_duplicate_key_wins(spark: SparkSession) -> None:
    """Let JSON objects with a repeated field parse, the last value winning."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_array(c: Column | str) -> Column:
    """The text's top-level JSON array as ``array<variant>``; NULL for any other value or bad JSON."""
    return F.try_parse_json(_col(c)).try_cast("array<variant>")


def is_json_array(c: Column | str) -> Column:
    """True when the text parses as JSON whose top-level value is an array (``[]`` included)."""
    return json_array(c).isNotNull()


def plain_digits(number: Column) -> Column:
    """A number spelled with an exponent, such as ``-1.5E-7``, in plain digits: ``-0.00000015``."""
    digits = F.replace(F.regexp_extract(number, "^-?([0-9.]+)", 1), F.lit("."), F.lit(""))
    exponent = F.regexp_extract(number, "E(.+)$", 1).try_cast("int")
    whole = F.rpad(digits, F.greatest(exponent + 1, F.length(digits)), F.lit("0"))
    large = F.concat(F.left(whole, exponent + 1), F.lit("."), F.substr(whole, exponent + 2))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    return F.concat(F.regexp_extract(number, "^-?", 0), F.when(exponent < 0, small).otherwise(F.rtrim(large, F.lit("."))))


def field_text(element: Column, field: str) -> Column:
    """A field of a JSON object element as text: string content, number in plain digits, or boolean spelling.

    JSON null, an absent field or an element that is not an object give NULL.
    """
    text = F.try_variant_get(element, "$." + field, "string")
    return F.when(text.contains("E") & text.rlike("^-?[0-9.]+E-?[0-9]+$") & field_is_number(element, field), plain_digits(text)).otherwise(text)


def field_is_number(element: Column, field: str) -> Column:
    """True when the field holds a JSON number."""
    kind = F.schema_of_variant(F.try_variant_get(element, "$." + field, "variant"))
    return kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | kind.startswith("DECIMAL")


def element_text(element: Column) -> Column:
    """A scalar array element as text (string content or number spelling); NULL for JSON null."""
    return F.try_variant_get(element, "$", "string")
