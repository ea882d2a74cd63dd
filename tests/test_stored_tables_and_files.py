"""What refresh jobs may replace, and how raw files are read. The records are made up for the tests."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.numbers import clean_payment_amount
from ledgerline.functions.text import title
from ledgerline.plans.jobs import CustomerJobs
from ledgerline.sources.bronze import read_bronze_json, read_lookup_csv
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import VALUE_LOOKUPS
from ledgerline.streaming.jobs import UpsertLog


def test_full_refresh_reaches_gold_and_later_jobs_leave_silver_alone(spark, data_dir, params, tmp_path):
    base = f"{data_dir}/sf0.001"
    keyed = spark.read.parquet(f"{base}/raw_customers_keyed.parquet")
    nested = ("payment_history", "contracted_services")
    record = F.struct(*(F.try_parse_json(c).alias(c) if c in nested else F.col(c) for c in keyed.columns))
    keyed.select(F.to_json(record).alias("value")).write.text(f"{tmp_path}/raw")
    jobs = CustomerJobs(params, output_root=f"{tmp_path}/out")
    written = {(r["layer"], r["table_name"]): r["row_count"] for r in jobs.full_refresh(spark, f"{tmp_path}/raw", base).collect()}
    assert len(written) == 11 and all(written.values())
    jobs.gold_refresh(spark, base)  # its records repeat keys, which the silver check refuses
    stored = TableStore(spark, f"{tmp_path}/out").read("silver", "silver_cleaned_customers")
    assert stored.count() == written["silver", "silver_cleaned_customers"]


def test_readers_see_a_commit_or_nothing_of_it(spark, tmp_path):
    """A job that stops before it commits leaves all tables as they were."""
    store = TableStore(spark, f"{tmp_path}")
    one, two, three = (spark.range(n).coalesce(1) for n in (1, 2, 3))
    store.stage(one, "a", "x")
    store.stage(one, "a", "y")
    assert not TableStore(spark, f"{tmp_path}").holds("a", "x")
    store.commit()
    store.stage(two, "a", "x")
    stopped = TableStore(spark, f"{tmp_path}")
    assert [stopped.read("a", t).count() for t in "xy"] == [1, 1]
    stopped.write(three, "a", "y")
    assert [TableStore(spark, f"{tmp_path}").read("a", t).count() for t in "xy"] == [1, 3]


def test_unreadable_json_stops_the_job(spark, tmp_path):
    (tmp_path / "good.json").write_text('{"record_uuid": "a", "payment_history": [{"amount": 1, "amount": 2}]}\n')
    assert read_bronze_json(spark, str(tmp_path)).first()["payment_history"] == '[{"amount":2}]'
    (tmp_path / "bad.json").write_text('{"record_uuid": "b", \n')
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        read_bronze_json(spark, str(tmp_path)).collect()


def test_several_spread_values_in_a_file_stop_the_job(spark, tmp_path):
    """Made-up records. Reading only the first value would lose the second without a word."""
    (tmp_path / "two.json").write_text('{"record_uuid": "a",\n "age": "3"}\n{"record_uuid": "b",\n "age": "4"}\n')
    with pytest.raises(Exception, match="MALFORMED"):
        read_bronze_json(spark, str(tmp_path)).collect()


def test_a_folder_may_mix_lines_and_spread_arrays(spark, params, tmp_path):
    raw = tmp_path / "raw"
    raw.mkdir()
    (raw / "lines.json").write_text('\n{"record_uuid": "a"}\n{"record_uuid": "b"}\n')
    (raw / "arrays.json").write_text('[{"record_uuid": "c"}, {"record_uuid": "d"}]\n[{"record_uuid": "e"}]\n')
    (raw / "spread [1] é.json").write_text('[\n  {"record_uuid": "f",\n   "age": "3"},\n  {"record_uuid": "g"}\n]\n')
    (raw / "begun.json").write_text('[{"record_uuid": "h", "payment_history": [1]\n}, {"record_uuid": "i"}]')
    jobs = CustomerJobs(params, output_root=f"{tmp_path}/out")
    for ingest in (jobs.stream_bronze, jobs.stream_bronze, jobs.ingest_json):
        found = ingest(spark, str(raw))
        assert sorted(r["record_uuid"] for r in found.collect()) == list("abcdefghi")
        assert len(found.columns) == 25


def test_lookup_quotes_are_read_as_written(spark, tmp_path):
    (tmp_path / "x.csv").write_text('dirty_value,clean_value\n"a ""b"" c",d\n')
    assert tuple(read_lookup_csv(spark, f"{tmp_path}/x.csv", VALUE_LOOKUPS[0][0]).first()) == ('a "b" c', "d")


def test_only_a_missing_table_counts_as_empty(spark, tmp_path):
    schema = spark.range(0).withColumn("n", F.lit(1)).schema
    assert UpsertLog(spark, f"{tmp_path}/none", ("id",), schema).current().count() == 0
    (tmp_path / "broken" / "batch=0").mkdir(parents=True)
    (tmp_path / "broken" / "batch=0" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception, match="FAILED_READ_FILE|CANNOT_READ|not a Parquet"):
        UpsertLog(spark, f"{tmp_path}/broken", ("id",), schema).current().collect()


def test_words_and_amounts_at_the_edges(spark):
    row = spark.range(1).select(title(F.lit("x-𝐚AB")).alias("t"), clean_payment_amount(F.lit("10.00499999999999")).alias("a")).first()
    assert row["t"] == "X-𝐚ab" and row["a"] == Decimal("10.00")


def test_a_newer_file_wins_within_a_batch(spark, data_dir, params, tmp_path):
    """Even where the older file is smaller, or larger, than the newer one."""
    raw = spark.read.parquet(f"{data_dir}/sf0.001/raw_customers.parquet").limit(40)
    for key, old, new in (("a", 1, 30), ("b", 30, 1)):
        for name, rows, age in (("old", old, 100), ("new", new, 1)):
            folder = tmp_path / f"{key}-{name}"
            raw.limit(rows).withColumns({"record_uuid": F.lit(key), "operator": F.lit(name)}).coalesce(1).write.parquet(str(folder))
            (part,) = folder.glob("*.parquet")
            os.utime(part, (2_000_000_000 - age,) * 2)
    jobs = CustomerJobs(params, output_root=f"{tmp_path}/out")
    found = jobs.stream_latest_versions(spark, f"{tmp_path}/[ab]-*", f"{data_dir}/sf0.001")
    assert sorted((r["cleaned_record_uuid"], r["cleaned_operator"]) for r in found.collect()) == [("a", "New"), ("b", "New")]


def test_column_profile_follows_the_stored_file(spark, data_dir, params, tmp_path):
    base = tmp_path / "tables"
    base.mkdir()
    for source in os.listdir(f"{data_dir}/sf0.001"):
        if source != "raw_customers.parquet":
            (base / source).symlink_to(f"{data_dir}/sf0.001/{source}")
    raw = spark.read.parquet(f"{data_dir}/sf0.001/raw_customers.parquet").drop("age").withColumn("extra", F.lit(1))
    raw.write.parquet(f"{base}/raw_customers.parquet")
    stored = CustomerJobs(params).profile_columns(spark, str(base)).filter("table_name = 'raw_customers'")
    assert [r["column_name"] for r in stored.orderBy("ordinal_position").collect()] == raw.columns


def test_profile_reports_store_every_statement(spark, data_dir, params, tmp_path):
    jobs = CustomerJobs(params, output_root=f"{tmp_path}/out")
    for report, layer in ((jobs.raw_profile_report, "bronze_profile"), (jobs.silver_profile_report, "silver_profile")):
        written = report(spark, f"{data_dir}/sf0.001").collect()
        assert written
        assert {p.name for p in (tmp_path / "out" / layer).iterdir()} == {r["statement_name"] for r in written}
