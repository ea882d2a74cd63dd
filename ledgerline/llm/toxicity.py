"""Toxic text by a linear classifier over character n-grams with naive Bayes scaling.

A feature says whether an n-gram occurs in the text. It is scaled by the log of how much more
often toxic documents have it than others; logistic regression then learns one weight for each of
the features that tell the two kinds apart best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.ngrams import grams, labelled_sample
from ledgerline.llm.rows import schema_with, with_documents
from ledgerline.sources.store import checkpoint_root

SIZES = (4, 5, 6)
BITS = 18


def present(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The distinct features of each text."""
    last, places = np.zeros(1 << BITS, np.int32), np.arange(1 << 16, dtype=np.int32)
    for low, high, rows, features in grams(texts, SIZES, BITS):
        order = np.argsort(rows, kind="stable")
        features, cuts = features[order], np.searchsorted(rows[order], np.arange(high - low + 1))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            own = features[a:b]
            if len(own) > len(places):
                places = np.arange(len(own), dtype=np.int32)
            last[own] = places[: len(own)]
            yield own[last[own] == places[: len(own)]]  # each feature counts where it stands last


def telling_features(yes: np.ndarray, no: np.ndarray, toxic: int, others: int, features: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``features`` features whose shares of toxic and other documents lie furthest apart, and their log ratios."""
    a, b = (yes + 0.5) / (toxic + 1), (no + 0.5) / (others + 1)
    ratio = np.log(a / b)
    chosen = np.sort(np.argsort(-(a - b) * ratio, kind="stable")[:features])
    return chosen, ratio[chosen].astype(np.float32)


def train(x: np.ndarray, labels: np.ndarray, steps: int = 400, penalty: float = 5e-3) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient descent: a weight for each column, and the intercept.

    Both labels count alike in total, however rare one is.
    """
    importance = np.where(labels > 0, len(labels) / labels.sum(), len(labels) / (len(labels) - labels.sum())) / 2
    w = previous = np.zeros(x.shape[1], np.float32)
    intercept = 0.0
    top = np.ones(x.shape[1], np.float32)
    for _ in range(20):  # the largest curvature bounds the step
        top = x.T @ (x @ (top / np.linalg.norm(top)))
    rate = 4 / (1.2 * importance.max() * np.linalg.norm(top) / len(x) + penalty)
    for step in range(steps):
        ahead = w + (step / (step + 3)) * (w - previous)
        error = importance * (1 / (1 + np.exp(-np.clip(x @ ahead + intercept, -30, 30))) - labels)
        previous, w = w, ahead - rate * (x.T @ error.astype(np.float32) / len(x) + penalty * ahead)
        intercept -= float(error.mean())
    return w, intercept


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame, sample: int = 8_000, features: int = 2048) -> tuple[np.ndarray, float]:
    """A weight for every feature and the intercept, from at most ``sample`` documents that ``labels`` (doc_id, toxic) covers.

    The tasks that hold the sample count how many documents of each kind have a feature; only the
    ``features`` that these counts tell apart best come back for each document. Rare n-grams let a model
    learn its few toxic documents by heart: with weights for all n-grams it finds far fewer new ones.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BITS), np.int32)
        for batch in batches:
            for own, label in zip(present(batch.column("text").to_pylist()), batch.column("label").to_pylist(), strict=True):
                counts[int(label > 0), own] += 1
        yield pa.RecordBatch.from_arrays([pa.array([c.tobytes() for c in counts], pa.binary()), pa.array([0, 1], pa.int32())], ["counts", "label"])

    checkpoint_root(spark)
    texts = labelled_sample(docs, labels, "toxic", sample).select("text", "label").repartition(8).checkpoint()
    no, yes = np.zeros(1 << BITS, np.int64), np.zeros(1 << BITS, np.int64)
    for row in texts.mapInArrow(counted, "counts binary, label int").toLocalIterator():
        counts = np.frombuffer(row["counts"], np.int32)
        yes, no = (yes + counts, no) if row["label"] else (yes, no + counts)
    sizes = {bool(row["toxic"]): row["count"] for row in texts.groupBy((F.col("label") > 0).alias("toxic")).count().collect()}
    toxic, others = sizes.get(True, 0), sizes.get(False, 0)
    weights = np.zeros(1 << BITS, np.float32)
    if not toxic or not others:
        return weights, float(np.log((toxic + 1) / (others + 1)))
    chosen, ratio = telling_features(yes, no, toxic, others, features)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.packbits(np.isin(chosen, own)).tobytes() for own in present(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("label").cast(pa.int32()), pa.array(found, pa.binary())], ["label", "features"])

    rows = sorted((int(r["label"] > 0), bytes(r["features"])) for r in texts.mapInArrow(measured, "label int, features binary").collect())
    x = np.stack([np.unpackbits(np.frombuffer(f, np.uint8), count=len(chosen)) for _, f in rows]).astype(np.float32)
    x *= ratio
    w, intercept = train(x, np.array([y for y, _ in rows], float))
    weights[chosen] = w * ratio
    return weights, intercept


def score(docs: DataFrame, model: tuple[np.ndarray, float], carry: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` as ``document`` (the columns ``carry``), with ``score``, its probability of being toxic.

    Null and empty texts have no n-grams but one of spaces and score as the share of toxic
    documents does; repeated rows score alike; an empty table gives an empty table.
    """
    weights, intercept = model

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.string()).to_pylist()
            total = np.array([float(weights[own].sum()) for own in present(texts)]) + intercept
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))], ["document", "score"])

    rows = with_documents(docs, carry)
    return rows.mapInArrow(scored, schema_with(rows, "score double"))
