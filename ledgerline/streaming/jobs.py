"""Structured Streaming jobs: continuous bronze ingest and incrementally maintained tables.

All jobs are restartable with exactly-once results:

* Bronze ingest uses the file sink, whose commit log records each batch's files, with the source
  offsets in the checkpoint: a restart neither loses nor repeats a landed file.
* Keyed result tables are stored as an ``UpsertLog``: each micro-batch writes its changed rows
  to its own ``batch=<id>`` folder (overwritten if the batch is replayed), and the table is read
  as the newest row per key. Batch ids and state are checkpointed, so a replayed batch produces
  the same rows and replaces, not repeats, its folder.

Runs use ``trigger(availableNow=True)``: process everything that has landed, then stop; the same
code runs continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.dates import year_month
from ledgerline.functions.json import enable_last_duplicate_key_wins
from ledgerline.functions.numbers import MONEY_SUM
from ledgerline.operators.records import clean_record_key
from ledgerline.plans.params import RunParams
from ledgerline.plans.silver import KEY, SILVER_COLUMNS, cleaned_records, payment_rows
from ledgerline.sources.bronze import exact_path, read_bronze_json
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import RAW_COLUMNS, RAW_SCHEMA, Lookups


class UpsertLog:
    """A keyed table stored as per-batch change sets and read as the newest row per key.

    Every ``SUMMED_UP_EVERY`` batches the newest rows so far are stored together, so that readers and later batches
    need only these and the change sets since.
    """

    SUMMED_UP_EVERY = 20

    def __init__(self, spark: SparkSession, path: str, keys: tuple[str, ...], schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % self.SUMMED_UP_EVERY == 0:
            TableStore(self.spark, f"{self.path}/_summed_up").write(self._newest(self._changes(batch_id)), "before", str(batch_id))
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def _changes(self, before: int | None = None) -> DataFrame:
        schema = T.StructType(self.schema.fields + [T.StructField("batch", T.LongType())])
        try:
            changes = self.spark.read.schema(schema).parquet(self.path)
        except AnalysisException as e:  # before the first batch; any other failure must stop the batch
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)
        if before is not None:
            changes = changes.filter(F.col("batch") < before)
        summed_up = TableStore(self.spark, f"{self.path}/_summed_up")
        known = [int(name) for _, name in summed_up.current if before is None or int(name) <= before]
        if not known:
            return changes
        return changes.filter(F.col("batch") >= max(known)).unionByName(summed_up.read("before", str(max(known))))

    def _newest(self, changes: DataFrame) -> DataFrame:
        """The newest row of every key, with its batch."""
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        latest = changes.groupBy(*self.keys).agg(F.max_by(F.struct(*values, "batch"), F.col("batch")).alias("v"))
        return latest.select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in [*values, "batch"]])

    def current(self, before: int | None = None) -> DataFrame:
        """The newest row of every key among batches before ``before`` (all batches by default)."""
        return self._newest(self._changes(before)).drop("batch")


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


#: What Spark tells of a file; its content is only read if asked for.
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def stream_bronze_ingest(spark: SparkSession, landing: str, bronze: str, checkpoint: str, max_files: int = 100) -> DataFrame:
    """Append every JSON file landing under ``landing`` to the Parquet bronze table at ``bronze``.

    The stream follows the files' names; each batch reads its files as the bronze ingest does and
    replaces a folder of its own, so a repeated batch leaves no row twice. A file that cannot be
    read as JSON stops the stream instead of being stored as NULL rows.
    """
    found = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("maxFilesPerTrigger", max_files).load(landing).select("path")

    def append(batch: DataFrame, batch_id: int) -> None:
        files = sorted(exact_path(r["path"]) for r in batch.collect())
        if files:
            read_bronze_json(spark, *files).write.mode("overwrite").option("compression", "zstd").parquet(f"{bronze}/batch={batch_id}")

    _run(found.writeStream.foreachBatch(append), checkpoint)
    return spark.read.parquet(bronze).drop("batch")


def raw_stream(spark: SparkSession, landing: str, max_files: int = 100, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Bronze records landing as Parquet files, read as a stream with a fixed schema."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(landing)


ACQUISITION_SCHEMA = T.StructType(
    [
        T.StructField("registration_month", T.StringType()),
        T.StructField("cleaned_operator", T.StringType()),
        T.StructField("new_customers", T.LongType()),
    ]
)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: tuple[str, ...]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def stream_acquisition_counts(
    spark: SparkSession, raw: DataFrame, lookups: Lookups, params: RunParams, table: str, checkpoint: str
) -> DataFrame:
    """Keep distinct new records per registration month and operator up to date from a raw stream.

    Rows are cleaned as the silver table defines; a (month, operator, key) triple is counted the
    first time it is seen, however late it arrives (no watermark: the de-duplication state keeps
    every key). Each batch adds its new keys to the stored counts of the groups it touches.
    """
    enable_last_duplicate_key_wins(spark)
    keys = ("registration_month", "cleaned_operator")
    log = UpsertLog(spark, table, keys, ACQUISITION_SCHEMA)
    cleaned = cleaned_records(raw, lookups, params)
    triples = cleaned.filter(F.col("cleaned_registration_date").isNotNull()).select(
        year_month("cleaned_registration_date").alias("registration_month"), "cleaned_operator", KEY
    )
    first_seen = triples.dropDuplicates(["registration_month", "cleaned_operator", KEY])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy(*keys).agg(F.count("*").alias("added"))
        before = log.current(before=batch_id)
        joined = delta.join(before, _null_safe_join(delta, before, keys), "left")
        updated = joined.select(
            *[delta[k] for k in keys], (F.col("added") + F.coalesce(before["new_customers"], F.lit(0))).alias("new_customers")
        )
        log.write(updated, batch_id)

    _run(first_seen.writeStream.foreachBatch(upsert).outputMode("append"), checkpoint)
    return log.current()


PAYMENT_BEHAVIOR_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.StringType()),
        T.StructField("pending_payments", T.LongType()),
        T.StructField("problem_payments", T.LongType()),
        T.StructField("total_paid", T.DecimalType(28, 2)),
    ]
)


def stream_payment_behavior(
    spark: SparkSession, raw: DataFrame, lookups: Lookups, params: RunParams, table: str, checkpoint: str
) -> DataFrame:
    """Maintain per-record payment counts and totals from a raw stream, upserting changed records.

    The running totals live in Spark's checkpointed aggregation state; each batch emits the new
    totals of the records it touched (update mode) and stores them as that batch's change set.
    """
    enable_last_duplicate_key_wins(spark)
    log = UpsertLog(spark, table, (KEY,), PAYMENT_BEHAVIOR_SCHEMA)
    payments = payment_rows(cleaned_records(raw, lookups, params), params)
    status = F.lower(F.col("payment_status"))
    totals = payments.groupBy(KEY).agg(
        F.count_if(status == "pending").alias("pending_payments"),
        F.count_if(status.isin("late", "failed")).alias("problem_payments"),
        F.sum("payment_amount").cast(MONEY_SUM).alias("total_paid"),
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.select(*[f.name for f in PAYMENT_BEHAVIOR_SCHEMA.fields]), batch_id)

    _run(totals.writeStream.foreachBatch(upsert).outputMode("update"), checkpoint)
    return log.current()


def stream_latest_versions(
    spark: SparkSession, raw: DataFrame, lookups: Lookups, params: RunParams, table: str, checkpoint: str
) -> DataFrame:
    """Merge arriving raw records into a unique-key silver table, newer versions replacing older.

    ``raw`` is a stream straight from Parquet files. Newer means a later micro-batch, and within a
    batch a file modified later, then the later path, then the later row of a file. The newest raw
    version of each key is chosen first, so only that one is cleaned. The stored table holds
    exactly one row per record key.
    """
    enable_last_duplicate_key_wins(spark)
    sample = cleaned_records(raw, lookups, params).schema
    log = UpsertLog(spark, table, (KEY,), T.StructType([sample[c] for c in SILVER_COLUMNS]))
    version = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        newest = clean_record_key(batch).groupBy("record_uuid").agg(F.max_by("record", "version").alias("record"))
        log.write(cleaned_records(newest.select("record.*"), lookups, params), batch_id)

    versions = raw.select("record_uuid", F.struct(*RAW_COLUMNS).alias("record"), version.alias("version"))
    _run(versions.writeStream.foreachBatch(upsert).outputMode("append"), checkpoint)
    return log.current()


#: A pending payment is overdue when no paid one follows within this many days.
DAYS_TO_PAY = 30
UNPAID_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.StringType()),
        T.StructField("period", T.LongType()),
        T.StructField("unpaid", T.ArrayType(T.StructType([T.StructField("payment_date", T.DateType()), T.StructField("payment_amount", T.DecimalType(18, 2))]))),
        T.StructField("latest", T.DateType()),
    ]
)


def overdue_payments(log: UpsertLog, before: int | None = None) -> DataFrame:
    """The alerts that stand after the batches before ``before`` (all batches by default)."""
    current = log.current(before)
    latest = current.agg(F.max("latest")).first()[0]
    since = F.date_add("payment_date", DAYS_TO_PAY + 1)
    return current.select(KEY, F.inline("unpaid")).withColumn("overdue_since", since).filter(F.col("overdue_since") <= F.lit(latest).cast("date"))


def stream_overdue_payments(spark: SparkSession, raw: DataFrame, params: RunParams, table: str, checkpoint: str) -> DataFrame:
    """Keep alerts on pending payments that no paid one followed within 30 days, from a stream of deliveries.

    ``raw`` has the columns of a delivery. Time is the latest ``delivered_on`` read. The state holds a key's
    pending payments by periods of 30 days, each with the dates paid in it and in the next one, which
    are all that matter to it. So a state is small however many payments a key has, a late row finds
    the state it changes, and an alert goes away when its payment turns up. Whether a payment's days
    are over is decided on reading the table, so a batch raises alerts of records that it doesn't hold.
    """
    enable_last_duplicate_key_wins(spark)
    log = UpsertLog(spark, table, (KEY, "period"), UNPAID_SCHEMA)
    keyed = clean_record_key(raw, "record_uuid", KEY).select(KEY, "payment_history")
    payments = payment_rows(keyed, params).filter("payment_date is not null and payment_status in ('Pending', 'Paid')")
    period = F.floor(F.unix_date("payment_date") / DAYS_TO_PAY)
    paid = F.col("payment_status") == "Paid"
    periods = F.explode(F.when(paid, F.array(period - 1, period)).otherwise(F.array(period))).alias("period")
    asked = F.when(~paid, F.struct("payment_date", "payment_amount")).alias("asked")
    facts = payments.select(KEY, periods, asked, F.when(paid, F.col("payment_date")).alias("paid_on"), F.lit(None).cast("date").alias("day"))
    clock = raw.select(*(F.lit(None).cast(facts.schema[c].dataType).alias(c) for c in facts.columns[:-1]), F.col("delivered_on").alias("day"))
    states = facts.union(clock).groupBy(KEY, "period").agg(F.collect_set("asked").alias("asked"), F.collect_set("paid_on").alias("paid_on"), F.max("day").alias("latest"))

    def settled(asked: Column) -> Column:
        return F.exists("paid_on", lambda day: (day > asked["payment_date"]) & (day <= F.date_add(asked["payment_date"], DAYS_TO_PAY)))

    unpaid = states.select(KEY, "period", F.filter("asked", lambda a: ~settled(a)).alias("unpaid"), "latest")
    _run(unpaid.writeStream.foreachBatch(log.write).outputMode("update"), checkpoint)
    return overdue_payments(log)
