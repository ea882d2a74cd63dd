"""Models read their features many times, but work them out once."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.plans.models import customer_segments, payment_problem_model
from ledgerline.plans.records import CUSTOMER_360_ATTRIBUTES, PAYMENT_SUMMARY_COLUMNS
from ledgerline.plans.silver import KEY

DOUBLES = [c for c in CUSTOMER_360_ATTRIBUTES if c.endswith(("_gb", "_usd", "_month", "_limit", "_score"))]


def c360(spark, read):
    """Made-up records that count in ``read`` how often they are worked out."""

    def counted(n):
        read.add(1)
        return float(n % 17)

    value = F.udf(counted, "double")("id")
    rows = spark.range(400).withColumn("v", value)
    columns = {KEY: F.col("id").cast("string"), "cleaned_age": F.col("id").cast("int") % 90, "cleaned_registration_date": F.lit("2020-01-01").cast("date"), "services_list": F.lit("Voice")}
    columns |= {c: F.col("v") + i for i, c in enumerate(DOUBLES)} | {"payments": F.lit(2), "problem_payments": (F.col("v") > 8).cast("int")}
    wanted = [c for c in (*CUSTOMER_360_ATTRIBUTES, "services_list", *PAYMENT_SUMMARY_COLUMNS) if c in columns]
    return rows.select(*(columns[c].alias(c) for c in wanted))


def test_models_work_out_their_rows_once(spark, params):
    for model in (lambda rows: payment_problem_model(rows, params), customer_segments):
        read = spark.sparkContext.accumulator(0)
        assert model(c360(spark, read)).count() == 400
        assert read.value <= 2 * 400
