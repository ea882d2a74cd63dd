"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the stage before kept and returns documents with the same
columns; the last returns the pieces of the packed sequences. Stages are written to Parquet and
read again, so a lost executor never sends the work back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import mixing, packing, quality_rules, simhash, substrings
from ledgerline.llm.rows import documents_of
from ledgerline.sources.store import scratch_folder
from ledgerline.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the quality rules, which are trained on the folder's labels."""
    trees = quality_rules.fit(docs, read_table(spark, base, "labels"))
    return documents_of(quality_rules.judge(docs, trees).filter("kept"))


def one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    found = simhash.near_duplicates(spark, docs, shingle=4, distance=4)
    return documents_of(found.filter(F.col("document.doc_id").eqNullSafe(F.col("component_id"))).dropDuplicates(["component"]))


def without_repeats(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, without passages of 50 words or more that an earlier document holds."""
    cut = substrings.without_repeats(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("document.text"))
    return counted(documents_of(cut, text=text))


def mixed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, shuffled within shards."""
    return counted(mixing.mixed_documents(mixing.mix(spark, docs)))


def packed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The pieces of the training sequences, with their token ids."""
    return packing.pack(docs.select("doc_id", "text")).select("document.*", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")


def counted(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars, where they have it, brought up to date with the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality_rules", good_documents),
    ("near_duplicates", one_of_each),
    ("repeated_passages", without_repeats),
    ("source_mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents of a dataset folder."""
    folder, docs = scratch_folder(spark, "corpus"), read_table(spark, base, "documents")
    for name, stage in STAGES:
        stage(spark, docs, base).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
