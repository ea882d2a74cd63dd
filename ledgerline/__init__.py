"""ledgerline: a Spark-native bronze/silver/gold pipeline for messy mobile-customer records.

The package turns raw customer records (free-text categories, dates and numbers kept as text,
payment histories and service lists as JSON text) into cleaned silver tables, reporting gold
tables and business answers, with profiling and data-quality jobs alongside.

Layout:

* ``functions``  Column -> Column cleaning rules (text, numbers, dates, JSON).
* ``operators``  DataFrame -> DataFrame building blocks (lookups, flattening, profiling, checks).
* ``sources``    Readers and writers: JSON bronze ingest, CSV lookups, Parquet tables.
* ``plans``      The silver, gold and insight tables and the refresh jobs that store them.
* ``streaming``  Structured Streaming versions of ingest and incremental aggregates.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
