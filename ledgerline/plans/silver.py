"""The four silver tables.

Plan shape: cleaning, the lookup joins (broadcast) and the payment rows are computed in the scan's
partitions, with no exchange. Per-key tables start from version rows: the silver rows are
collapsed into distinct versions with a copy count, an aggregation that combines map-side, so a
group of copies however large crosses the network as one row per task. Per-key facts are
aggregations by key joined back to the version rows, so a key holding many rows is split by
adaptive skew-join handling instead of landing in one task; the record-to-payment join is
evaluated without joining payment rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import clean_date
from ledgerline.functions.numbers import (
    MONEY_SUM,
    clean_age,
    clean_coordinate,
    clean_customer_id,
    clean_numeric_default,
    clean_payment_amount,
)
from ledgerline.functions.text import clean_device_model, clean_email, title
from ledgerline.functions.json import field_is_number, field_text, json_array
from ledgerline.operators.nested import explode_payment_objects, joined_or_null, service_names
from ledgerline.operators.records import add_audit_columns, clean_record_key, standardize_categories
from ledgerline.plans.params import RunParams
from ledgerline.sources.tables import Lookups

KEY = "cleaned_record_uuid"

SILVER_COLUMNS = (
    "cleaned_record_uuid",
    "cleaned_customer_id",
    "cleaned_country",
    "cleaned_city",
    "cleaned_operator",
    "cleaned_plan_type",
    "cleaned_status",
    "cleaned_age",
    "cleaned_credit_score",
    "cleaned_device_brand",
    "cleaned_registration_date",
    "contracted_services",
    "payment_history",
    "cleaned_monthly_data_gb",
    "cleaned_monthly_bill_usd",
    "cleaned_device_model",
    "cleaned_last_payment_date",
    "cleaned_credit_limit",
    "cleaned_data_usage_current_month",
    "cleaned_latitude",
    "cleaned_longitude",
    "ingestion_timestamp",
    "data_origin",
)

PAYMENT_COLUMNS = ("payment_date", "payment_status", "payment_amount")

# Columns the weighted record rows carry: the customer summary's attributes.
WEIGHTED_COLUMNS = SILVER_COLUMNS[:11]

# Numeric columns read with a 0.0 default: (bronze column, silver column).
NUMERIC_DEFAULTS = (
    ("monthly_data_gb", "cleaned_monthly_data_gb"),
    ("monthly_bill_usd", "cleaned_monthly_bill_usd"),
    ("credit_limit", "cleaned_credit_limit"),
    ("data_usage_current_month", "cleaned_data_usage_current_month"),
    ("credit_score", "cleaned_credit_score"),
)


def clean_scalar_columns(df: DataFrame, params: RunParams) -> DataFrame:
    """Add the cleaned scalar columns (everything but the category lookups) to bronze rows."""
    cols = {
        "cleaned_customer_id": clean_customer_id("customer_id"),
        "cleaned_first_name": title("first_name"),
        "cleaned_last_name": title("last_name"),
        "cleaned_email": clean_email("email"),
        "cleaned_phone_number": F.col("phone_number"),
        "cleaned_age": clean_age("age"),
        "cleaned_registration_date": clean_date("registration_date", params.as_of),
        "cleaned_last_payment_date": clean_date("last_payment_date", params.as_of),
        "cleaned_device_model": clean_device_model("device_model"),
        "cleaned_latitude": clean_coordinate("latitude"),
        "cleaned_longitude": clean_coordinate("longitude"),
    }
    for src, dst in NUMERIC_DEFAULTS:
        cols[dst] = clean_numeric_default(src)
    return df.withColumns(cols)


def keyed_records(raw: DataFrame) -> DataFrame:
    """Bronze rows with a usable key, the key renamed.

    Rows stay in the scan's partitions at every input size: a key or a group of copies may be hot,
    so per-key work starts from ``version_counts``, which collapses copies before any exchange.
    """
    return clean_record_key(raw, "record_uuid", KEY)


def clean_keyed(keyed: DataFrame, lookups: Lookups, params: RunParams, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 23 silver columns, and those in ``keep``, of bronze rows whose key is already filtered and renamed."""
    cleaned = standardize_categories(clean_scalar_columns(keyed, params), lookups)
    return add_audit_columns(cleaned, params).select(*SILVER_COLUMNS, *keep)


def cleaned_records(raw: DataFrame, lookups: Lookups, params: RunParams) -> DataFrame:
    """The cleaned customer-record table: one typed row per bronze row with a usable key.

    Repeated keys and repeated rows stay (no de-duplication).
    """
    return clean_keyed(keyed_records(raw), lookups, params)


def payment_rows(records: DataFrame, params: RunParams, keep_index: bool = False) -> DataFrame:
    """One cleaned row per payment-history element: date, title-cased status and money amount.

    ``records`` needs only the record key and the stored ``payment_history`` text.
    """
    exploded = explode_payment_objects(records, "payment_history", keep=(KEY,))
    cols = [
        F.col(KEY),
        clean_date("date_text", params.as_of).alias("payment_date"),
        title("status_text").alias("payment_status"),
        clean_payment_amount("amount_text", F.col("amount_is_number")).alias("payment_amount"),
    ]
    if keep_index:
        cols.insert(1, F.col("element_index"))
    return exploded.select(*cols)


def _joined_service_lists(lists: Column) -> Column:
    """Per-row service lists of one key joined in text order, NULL when there are none."""
    return F.when(F.size(lists) > 0, F.array_join(F.array_sort(lists), ", "))


def with_row_service_list(records: DataFrame) -> DataFrame:
    """Add ``__row_services``: the row's own ', '-joined service list, NULL when it has none."""
    named = records.withColumn("__names", service_names("contracted_services"))
    return named.withColumn("__row_services", joined_or_null(F.col("__names"))).drop("__names")


def version_counts(rows: DataFrame, columns: tuple[str, ...] = SILVER_COLUMNS) -> DataFrame:
    """Distinct combinations of ``columns`` (NULL equal to NULL) with their ``copies``.

    The aggregation combines map-side, so a group of copies, however large, leaves each task as
    one row; per-key work downstream runs on these version rows, each standing for ``copies``
    rows. Pass only the columns a table needs: rows that agree on them are interchangeable.
    """
    return rows.groupBy(*columns).agg(F.count("*").alias("copies"))


def version_counts_of(versions: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``version_counts`` over fewer columns, from versions that are already counted."""
    return versions.groupBy(*columns).agg(F.sum("copies").alias("copies"))


def _lists_with_copies(lists: Column) -> Column:
    """Expand collected (list, copies) pairs into the multiset of per-row service lists."""
    return F.flatten(F.transform(lists, lambda p: F.array_repeat(p["list"], p["copies"].cast("int"))))


def service_lists(records: DataFrame) -> DataFrame:
    """One row per record key with at least one usable service: the ', '-joined list.

    A key held by several rows joins the lists of all its rows, taken in text order so the
    result does not depend on how rows arrive. ``records`` needs only the key and the stored
    ``contracted_services`` text; rows agreeing on both are collapsed first.
    """
    versions = version_counts(records, (KEY, "contracted_services"))
    per_row = with_row_service_list(versions)
    listed = per_row.filter(F.col("__row_services").isNotNull())
    per_key = listed.groupBy(KEY).agg(
        F.collect_list(F.struct(F.col("__row_services").alias("list"), F.col("copies").alias("copies"))).alias("__lists")
    )
    return per_key.select(KEY, _joined_service_lists(_lists_with_copies(F.col("__lists"))).alias("services_list"))


def payment_fields(exploded: DataFrame, keep: tuple[str, ...], params: RunParams, element: str = "__e") -> DataFrame:
    """Cleaned payment columns from one JSON element per row; a NULL element gives NULL payment."""
    e = F.col(element)
    texts = exploded.select(
        *keep,
        e.isNotNull().alias("__has"),
        field_text(e, "date").alias("__date"),
        field_text(e, "status").alias("__status"),
        field_text(e, "amount").alias("__amount"),
        field_is_number(e, "amount").alias("__is_number"),
    )
    return texts.select(
        *keep,
        clean_date("__date", params.as_of).alias("payment_date"),
        title("__status").alias("payment_status"),
        F.when(F.col("__has"), clean_payment_amount("__amount", F.col("__is_number"))).alias("payment_amount"),
    )


def _key_service_lists(rows: DataFrame) -> DataFrame:
    """(key, __lists): each key's distinct per-row service lists with their copy counts.

    Identical lists of a key are summed before they are collected, so the collected array is
    bounded by the key's distinct lists, not by its rows.
    """
    listed = rows.filter(F.col("__row_services").isNotNull())
    per_list = listed.groupBy(KEY, "__row_services").agg(F.sum("copies").alias("__copies"))
    return per_list.groupBy(KEY).agg(
        F.collect_list(F.struct(F.col("__row_services").alias("list"), F.col("__copies").alias("copies"))).alias(
            "__lists"
        )
    )


#: A key with more rows than this is frequent: its rows are never brought together in one task.
MOST_ROWS = 2_000


#: Rows by how frequent their key is: those of usual keys and those of frequent ones (see ``by_frequency``).
Parts = tuple[DataFrame, DataFrame]


def by_frequency(rows: DataFrame | Parts, most: int = MOST_ROWS) -> Parts:
    """The rows of usual keys, brought together by key, and those of keys with more than ``most`` rows, left where they are.

    Rows travel once, and what is grouped or compared within a usual key afterwards needs no further exchange.
    There is at most one frequent key to ``most`` rows, so the list of them goes to every task. Rows that
    come in two parts already stay as they are.
    """
    if isinstance(rows, tuple):
        return rows
    counts = rows.groupBy(KEY).agg(F.count("*").alias("__rows"))
    frequent = F.broadcast(counts.filter(F.col("__rows") > most).select(KEY))
    return rows.join(frequent, KEY, "left_anti").repartition(KEY), rows.join(frequent, KEY, "left_semi")


def spread_join(rows: DataFrame, facts: DataFrame, key: str, most: int = 50_000) -> DataFrame:
    """Left join on ``key`` in which the ``rows`` of a key go to several tasks, about ``most`` to each.

    Keys above ``most`` rows, of which there are few, are dealt to parts, and their facts sent to each.
    """
    hot = rows.groupBy(key).agg(F.count("*").alias("__rows")).filter(F.col("__rows") > most)
    hot = F.broadcast(hot.select(key, F.ceil(F.col("__rows") / most).alias("__parts")))
    parts = F.coalesce("__parts", F.lit(1))
    dealt = rows.join(hot, key, "left").withColumn("__part", F.pmod(F.xxhash64(*rows.columns), parts)).drop("__parts")
    sent = facts.join(hot, key, "left").withColumn("__part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("__parts")
    return dealt.join(sent, [key, "__part"], "left").drop("__part")


def repeated(rows: DataFrame, times: str) -> DataFrame:
    """Every row as often as its column ``times`` says."""
    return rows.withColumn("__again", F.explode(F.array_repeat(F.lit(True), F.col(times).cast("int")))).drop("__again")


def customers_full(cleaned: DataFrame | Parts, params: RunParams, most: int = MOST_ROWS) -> DataFrame:
    """Every record row with every payment of its key (one row per payment, or one NULL-payment
    row), and its key's service list.

    This is the left join of the records to their payments and service lists on the record key.
    The rows of a key with up to ``most`` of them are brought together once and see each other's payment
    histories and services there. Frequent keys are joined to their distinct histories.
    """
    usual, frequent = by_frequency(cleaned, most)
    return _full_within_keys(version_counts(usual), params).unionAll(_full_by_join(version_counts(frequent), params))


def _full_within_keys(versions: DataFrame, params: RunParams) -> DataFrame:
    """``customers_full`` of versions that lie together by key."""
    of_key = Window.partitionBy(KEY)
    history = F.when(F.col("payment_history").isNotNull(), F.struct("payment_history", "copies"))
    services = F.when(F.col("__row_services").isNotNull(), F.struct(F.col("__row_services").alias("list"), "copies"))
    seen = with_row_service_list(versions).withColumns({"__histories": F.collect_list(history).over(of_key), "__lists": F.collect_list(services).over(of_key)})
    none = F.array().cast("array<variant>")
    payments = F.flatten(F.transform("__histories", lambda h: F.flatten(F.array_repeat(F.coalesce(json_array(h["payment_history"]), none), h["copies"].cast("int")))))
    listed = seen.withColumn("services_list", _joined_service_lists(_lists_with_copies(F.col("__lists"))))
    kept = (*SILVER_COLUMNS, "services_list")
    paid = listed.select(*kept, "copies", F.explode_outer(payments).alias("__e"))
    return payment_fields(repeated(paid, "copies"), kept, params).select(*SILVER_COLUMNS, *PAYMENT_COLUMNS, "services_list")


def _full_by_join(versions: DataFrame, params: RunParams) -> DataFrame:
    """``customers_full`` of keys with many versions.

    The join is made with the key's distinct payment histories instead of its payments: a joined row holds one
    history, and its payments and the copies of both sides are generated from there.
    """
    paid = versions.groupBy(KEY, F.col("payment_history").alias("__history")).agg(F.sum("copies").alias("__histories"))
    paid = paid.filter(F.size(json_array("__history")) > 0)
    lists = _key_service_lists(with_row_service_list(version_counts_of(versions, (KEY, "contracted_services"))))
    lists = lists.select(KEY, _joined_service_lists(_lists_with_copies(F.col("__lists"))).alias("services_list"))
    joined = spread_join(versions, paid.join(lists, KEY, "full"), KEY)
    element = F.explode_outer(json_array("__history")).alias("__e")
    kept = (*SILVER_COLUMNS, "services_list")
    payments = joined.select(*kept, "copies", F.coalesce("__histories", F.lit(1)).alias("__histories"), element)
    full = payment_fields(repeated(repeated(payments, "copies"), "__histories"), kept, params)
    return full.select(*SILVER_COLUMNS, *PAYMENT_COLUMNS, "services_list")


def payment_summary_columns(df: DataFrame, history: str, params: RunParams) -> DataFrame:
    """Add payments, pending_payments, problem_payments, positive_payments, total_paid and
    last_payment, computed inside each row from its payment-history text.

    Elements are decoded once into an array of cleaned (date, status, amount) structs in one
    projection; the counts and sums then read that array.
    """
    elements = F.coalesce(json_array(history), F.array().cast("array<variant>"))
    fields = df.withColumn(
        "__raw",
        F.transform(
            elements,
            lambda e: F.struct(
                field_text(e, "date").alias("d"),
                field_text(e, "status").alias("s"),
                field_text(e, "amount").alias("a"),
                field_is_number(e, "amount").alias("n"),
            ),
        ),
    )
    cleaned = fields.withColumn(
        "__pay",
        F.transform(
            "__raw",
            lambda r: F.struct(
                clean_date(r["d"], params.as_of).alias("date"),
                F.lower(title(r["s"])).alias("status"),
                clean_payment_amount(r["a"], r["n"]).alias("amount"),
            ),
        ),
    ).drop("__raw")
    zero = F.lit(Decimal("0.00")).cast(MONEY_SUM)
    pay = F.col("__pay")
    return cleaned.withColumns(
        {
            "payments": F.size(pay).cast("long"),
            "pending_payments": F.size(F.filter(pay, lambda p: p["status"] == "pending")).cast("long"),
            "problem_payments": F.size(F.filter(pay, lambda p: p["status"].isin("late", "failed"))).cast("long"),
            "positive_payments": F.size(F.filter(pay, lambda p: p["amount"] > 0)).cast("long"),
            "total_paid": F.aggregate(pay, zero, lambda acc, p: (acc + p["amount"]).cast(MONEY_SUM)),
            "last_payment": F.array_max(F.transform(pay, lambda p: p["date"])),
        }
    ).drop("__pay")



def key_payment_facts(records: DataFrame, params: RunParams) -> DataFrame:
    """Per record key: rows holding it and the counts and amount total of all its payments.

    ``key_rows``, ``key_payments``, ``key_positive``, ``key_pending``, ``key_problems`` and
    ``key_revenue``; keys without payments have zeros. Both aggregations combine map-side, so a
    hot key costs one partial row per task.
    """
    rows = records.groupBy(KEY).agg(F.count("*").alias("key_rows"))
    status = F.lower(F.col("payment_status"))
    payments = payment_rows(records.select(KEY, "payment_history"), params).groupBy(KEY).agg(
        F.count("*").alias("key_payments"),
        F.count_if(F.col("payment_amount") > 0).alias("key_positive"),
        F.count_if(status == "pending").alias("key_pending"),
        F.count_if(status.isin("late", "failed")).alias("key_problems"),
        F.sum("payment_amount").cast(MONEY_SUM).alias("key_revenue"),
    )
    zero = {c: 0 for c in ("key_payments", "key_positive", "key_pending", "key_problems")}
    joined = rows.join(payments, KEY, "left").fillna(zero)
    return joined.withColumn("key_revenue", F.coalesce(F.col("key_revenue"), F.lit(Decimal("0.00")).cast(MONEY_SUM)))


def weighted_records(records: DataFrame, params: RunParams, columns: tuple[str, ...] = WEIGHTED_COLUMNS) -> DataFrame:
    """Distinct record rows with the per-key facts that summarise the joined table without building it.

    The rows are the distinct combinations of ``columns`` with their ``copies`` (see
    ``version_counts``). Per record key they carry ``key_rows`` (rows holding the key),
    ``key_payments``, ``key_positive``, ``key_pending``, ``key_problems``, ``key_revenue`` (the
    amount total of all the key's payments), ``key_services`` (the key's service list) and
    ``weight``, the number of rows each record row has in the joined table:
    ``max(1, key_payments)``.

    The per-key facts are aggregations by key (payments are generated from each row's history
    and counted, combining map-side) joined back to the version rows; a key holding a large
    share of the rows is split by adaptive skew-join handling rather than sent to one task.

    The joined table pairs every row of a key with every payment of that key, so any sum over it
    is a sum over these rows weighted by ``weight * copies``; aggregations use that instead of
    generating payment rows.
    """
    versions = version_counts(records, columns)
    facts = key_payment_facts(records, params)
    lists = _key_service_lists(with_row_service_list(version_counts(records, (KEY, "contracted_services"))))
    joined = versions.join(facts, KEY).join(lists, KEY, "left")
    return joined.withColumns(
        {
            "key_services": _joined_service_lists(F.coalesce(_lists_with_copies(F.col("__lists")), F.array())),
            "weight": F.greatest(F.col("key_payments"), F.lit(1)).cast("long"),
        }
    ).drop("__lists")


@dataclass
class Silver:
    """The silver tables of one run, built lazily from bronze rows and the lookups.

    Row-level tables (cleaned records, payment rows) are computed in the scan's partitions with
    no exchange; per-key tables start from the version rows, which collapse copies map-side
    before the only exchange by record key.
    """

    raw: DataFrame
    lookups: Lookups
    params: RunParams

    @cached_property
    def keyed(self) -> DataFrame:
        return keyed_records(self.raw)

    @cached_property
    def cleaned(self) -> DataFrame:
        return clean_keyed(self.keyed, self.lookups, self.params)

    @cached_property
    def parts(self) -> Parts:
        """The cleaned rows of usual and of frequent keys, parted before they are cleaned, so that each is cleaned once."""
        usual, frequent = by_frequency(self.keyed)
        return clean_keyed(usual, self.lookups, self.params), clean_keyed(frequent, self.lookups, self.params)

    @cached_property
    def payments(self) -> DataFrame:
        return payment_rows(self.keyed, self.params)

    @cached_property
    def services(self) -> DataFrame:
        return service_lists(self.keyed)

    @cached_property
    def full(self) -> DataFrame:
        return customers_full(self.parts, self.params)

    @cached_property
    def weighted(self) -> DataFrame:
        return weighted_records(self.cleaned, self.params)
