"""Carrying whole documents through Python functions without name clashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Python functions get whole documents in Arrow batches of about this size, or of one longer document.
BATCH_BYTES = 4 << 20


def named(column: str) -> Column:
    """A column by its exact name, whatever characters the name holds."""
    return F.col("`" + column.replace("`", "``") + "`")


def with_documents(docs: DataFrame, carry: list[str] | None = None, **more: Column) -> DataFrame:
    """``document`` (a struct of the columns ``carry``, all by default), ``text`` as bytes, and ``more``.

    Limits the Arrow batches of the session to ``BATCH_BYTES``, as an executor holds several of them
    for each of its tasks, in the JVM and in Python.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    document = F.struct(*(named(c).alias(c) for c in (docs.columns if carry is None else carry)))
    return docs.select(document.alias("document"), F.col("text").cast("binary").alias("text"), *(c.alias(k) for k, c in more.items()))


def schema_with(rows: DataFrame, added: str) -> T.StructType:
    """The schema of ``document`` followed by the columns ``added``, given as DDL."""
    return T.StructType([rows.schema["document"], *T.StructType.fromDDL(added).fields])


def documents_of(rows: DataFrame, **replaced: Column) -> DataFrame:
    """The carried documents as a table again, with some columns replaced."""
    fields = rows.schema["document"].dataType.names
    return rows.select(*((replaced[c] if c in replaced else F.col("document").getField(c)).alias(c) for c in fields))


def broadcast_if_small(table: DataFrame, most: int = 100_000) -> DataFrame:
    """``table`` marked for broadcasting if it has at most ``most`` rows; otherwise Spark chooses the join."""
    return F.broadcast(table) if table.limit(most + 1).count() <= most else table
