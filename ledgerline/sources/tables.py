"""Reading the pipeline's input tables from a folder of Parquet files.

A dataset folder holds ``raw_customers.parquet`` (the bronze records, every column text) and one
Parquet file per value lookup. Lookups are small, fixed reference tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 25 bronze columns in stored order.
RAW_COLUMNS = (
    "record_uuid",
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "phone_number",
    "age",
    "country",
    "city",
    "operator",
    "plan_type",
    "device_brand",
    "device_model",
    "status",
    "monthly_data_gb",
    "monthly_bill_usd",
    "registration_date",
    "last_payment_date",
    "credit_limit",
    "data_usage_current_month",
    "latitude",
    "longitude",
    "credit_score",
    "contracted_services",
    "payment_history",
)

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# The six value lookups: (table name, bronze column it standardises).
VALUE_LOOKUPS = (
    ("country_mapping", "country"),
    ("city_mapping", "city"),
    ("operator_mapping", "operator"),
    ("plan_type_mapping", "plan_type"),
    ("device_brand_mapping", "device_brand"),
    ("status_mapping", "status"),
)
CITY_COUNTRY = "city_country_mapping"
LOOKUP_NAMES = tuple(name for name, _ in VALUE_LOOKUPS) + (CITY_COUNTRY,)

# Key and value column of each lookup.
LOOKUP_COLUMNS = {name: ("dirty_value", "clean_value") for name, _ in VALUE_LOOKUPS}
LOOKUP_COLUMNS[CITY_COUNTRY] = ("city", "correct_country")

def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """One Parquet table of a dataset folder; a known schema skips reading the file footers for it."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(base, name))


def read_raw(spark: SparkSession, base: str) -> DataFrame:
    """The bronze records, all 25 columns as text."""
    return read_table(spark, base, "raw_customers", RAW_SCHEMA)


def lookup_schema(name: str) -> T.StructType:
    key, value = LOOKUP_COLUMNS[name]
    return T.StructType([T.StructField(key, T.StringType()), T.StructField(value, T.StringType())])


@dataclass
class Lookups:
    """The seven lookups, each a two-column string DataFrame.

    No broadcast hint is forced: the planner broadcasts a lookup only when its size estimate
    (from the files' sizes) is under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive
    execution re-checks the actual size at run time. A lookup that has grown past the threshold
    is joined with a shuffle join instead, so the bound is checked on every run for free.
    """

    tables: dict[str, DataFrame]

    def table(self, name: str) -> DataFrame:
        return self.tables[name]

    def value_lookup(self, column: str) -> DataFrame:
        """The (dirty_value, clean_value) lookup of a bronze category column."""
        for name, col in VALUE_LOOKUPS:
            if col == column:
                return self.table(name)
        raise KeyError(column)


def load_lookups(spark: SparkSession, base: str) -> Lookups:
    """The seven lookups of a dataset folder."""
    return Lookups({name: read_table(spark, base, name, lookup_schema(name)) for name in LOOKUP_NAMES})
