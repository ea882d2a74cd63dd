"""Bronze ingest: raw customer JSON files into the all-text bronze table, and lookup CSV files.

The JSON reader uses a fixed schema: the 23 scalar fields as strings and the two nested fields as
``variant``, re-serialised with ``to_json``. Reading the nested fields as strings would strip the
quotes of a JSON string (``"[1]"`` would pass for an array); as variant they keep them, and JSON
null stays the text ``null`` while an absent field stays SQL NULL. A folder may mix files of JSON
Lines, or of one top-level array per line, with files that hold one array spread over many lines.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.json import enable_last_duplicate_key_wins
from ledgerline.sources.tables import LOOKUP_COLUMNS, LOOKUP_NAMES, RAW_COLUMNS

NESTED_COLUMNS = ("contracted_services", "payment_history")

BRONZE_JSON_SCHEMA = T.StructType(
    [T.StructField(c, T.VariantType() if c in NESTED_COLUMNS else T.StringType(), True) for c in RAW_COLUMNS]
)


def bronze_columns(df: DataFrame) -> DataFrame:
    """The 25 bronze columns as text, nested fields serialised back to JSON."""
    return df.select(*[F.to_json(c).alias(c) if c in NESTED_COLUMNS else F.col(c) for c in RAW_COLUMNS])


def spread_files(spark: SparkSession, paths: list[str]) -> set[str]:
    """The files under ``paths`` that hold one JSON value over several lines.

    Their first line is not whole JSON, but all their text is. A file with several such values is
    not among them: read line by line, it stops the job, where a reader of one value would skip the rest.
    """
    place = F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")
    lines = spark.read.text(paths).select("value", *place, F.monotonically_increasing_id().alias("row")).filter(F.col("value").rlike(r"\S"))
    first = lines.groupBy("file", "block").agg(F.min("row").alias("row")).groupBy("file").agg(F.min_by("row", "block").alias("row"))
    opening = lines.join(first.select("row"), "row", "left_semi").filter(F.get_json_object("value", "$").isNull())
    begun = sorted(unquote(r["file"]) for r in opening.select("file").collect())
    if not begun:
        return set()
    texts = spark.read.text([exact_path(f) for f in begun], wholetext=True)
    whole = texts.filter(F.json_array_length(F.concat(F.lit("["), "value", F.lit("]"))) == 1)
    return {unquote(r["file"]) for r in whole.select(place[0]).collect()}


def read_bronze_json(spark: SparkSession, *paths: str) -> DataFrame:
    """Raw customer objects from JSON files under ``paths``: one row per object, nothing cleaned.

    A record that cannot be read as JSON stops the job instead of being stored as a NULL row. Of a
    field that an object repeats, the last value counts.
    """
    enable_last_duplicate_key_wins(spark)
    reader = spark.read.schema(BRONZE_JSON_SCHEMA).option("mode", "FAILFAST")
    spread = spread_files(spark, list(paths))
    if not spread:
        return bronze_columns(reader.json(list(paths)))
    files = {unquote(r["file_path"]) for r in spark.read.format("binaryFile").load(list(paths)).select("_metadata.file_path").collect()}
    kinds = [(files - spread, False), (spread, True)]
    parts = [bronze_columns(reader.option("multiLine", several).json([exact_path(f) for f in sorted(own)])) for own, several in kinds if own]
    return parts[0].unionAll(parts[1]) if len(parts) == 2 else parts[0]


def exact_path(file: str) -> str:
    """A file's path for Spark's readers, which take some characters for patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", file)


def read_lookup_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One lookup CSV (UTF-8, header line) with an explicit two-column string schema, values as written."""
    key, value = LOOKUP_COLUMNS[name]
    schema = T.StructType([T.StructField(key, T.StringType()), T.StructField(value, T.StringType())])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("enforceSchema", False)
        .option("escape", '"')
        .csv(path)
    )


def lookup_csv_paths(folder: str) -> dict[str, str]:
    """The conventional CSV location of each lookup under ``folder``: ``<folder>/<name>.csv``."""
    return {name: f"{folder.rstrip('/')}/{name}.csv" for name in LOOKUP_NAMES}
