"""The corpus operators applied to a dataset folder, with production parameters.

Each function takes the session and a folder of Parquet tables and returns its full result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import common_lines, conversation_tree, languages, main_text, mixing, nearest_vectors, packing, quality_rules, quality_votes, simhash, substrings, toxicity
from ledgerline.sources.tables import read_table


def judged_quality(spark: SparkSession, base: str) -> DataFrame:
    """Every document's word, symbol and repetition counts, and whether the quality rules keep it."""
    docs = read_table(spark, base, "documents")
    trees = quality_rules.fit(docs, read_table(spark, base, "labels"))
    judged = quality_rules.judge(docs, trees, ["doc_id"])
    return judged.select("document.doc_id", *quality_rules.COUNTS, "base_failed", "kept", "score")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document id of its near-duplicate group."""
    found = simhash.near_duplicates(spark, read_table(spark, base, "documents").select("doc_id", "text"), carry=["doc_id"])
    return found.select("document.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages_removed(spark: SparkSession, base: str) -> DataFrame:
    """Every document's words, how many lie in passages of an earlier document, and the digest of the rest."""
    cut = substrings.without_repeats(read_table(spark, base, "documents").select("doc_id", "text"), carry=["doc_id"])
    return cut.select("document.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """How many words a mix with source weights 5, 2, 1 takes of every document, and its source's target."""
    mixed = mixing.mix(spark, read_table(spark, base, "documents"), carry=["doc_id"])
    return mixed.select("document.doc_id", "size", "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2,048 tokens, with a checksum of its ids."""
    packed = packing.pack(read_table(spark, base, "documents").select("doc_id", "text"))
    return packed.select("document.doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the checksum of its id; a null id belongs to none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's probability of being toxic, learned from two thirds of the labels."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    scored = toxicity.score(docs, toxicity.fit(spark, docs, labels.filter(~in_fold(3, 1))), ["doc_id"])
    return scored.select("document.doc_id", "score").select("doc_id", in_fold(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Every document's language, learned from three quarters of the documents."""
    docs = read_table(spark, base, "documents")
    found = languages.identify(docs, languages.fit(docs.filter(~in_fold(4, 2))), ["doc_id"])
    return found.select("document.doc_id", "lang_pred", "score", "rejected").select("doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score", "rejected")


def voted_quality(spark: SparkSession, base: str) -> DataFrame:
    """Every document's quality as its most similar labelled documents vote, from two thirds of the labels."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    scored = quality_votes.score(docs, quality_votes.fit(docs, labels.filter(~in_fold(3, 1))), carry=["doc_id"])
    return scored.select("document.doc_id", "score").select("doc_id", in_fold(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_vectors.search(spark, read_table(spark, base, "embeddings"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Every web page's main text and its length in characters."""
    found = main_text.main_text(read_table(spark, base, "pages").select("page_id", "url", "html"))
    return found.select("document.page_id", "document.url", "text", F.length("text").cast("long").alias("n_chars"))


def common_lines_removed(spark: SparkSession, base: str) -> DataFrame:
    """Every document's lines, how many of them ten documents or more share, and the digest of the rest."""
    cut = common_lines.without_common_lines(read_table(spark, base, "documents").select("doc_id", "text"), carry=["doc_id"])
    return cut.select("document.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def conversation_starts(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every sequence of first turns that conversations have, with the totals of all that goes on from it.

    ``saved_tokens`` counts the words that need not be stored or read again if each shared turn is kept once.
    """
    nodes, ends = conversation_tree.tree(turns, conversations)
    nodes = nodes.withColumn("n_leaves", (F.col("n_children") == 0).cast("long")).withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("words")).checkpoint()
    totals = conversation_tree.subtree_totals(nodes, ["n_leaves", "saved_tokens"])
    joined = nodes.drop("n_leaves", "saved_tokens").join(totals, "node").join(conversation_tree.joined_ids_sha256(ends), "node", "left")
    return joined.select(
        "node.conv_id", "node.depth", F.col("parent.conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )
