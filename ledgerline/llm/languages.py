"""The language of a text by the nearest of several centroids for each language.

A text is a TF-IDF vector, of length 1, of the character n-grams in its words. The texts of a language are
clustered into a few centroids, since one language has several kinds of text; a text gets the
language of the centroid with the largest cosine. A text further from every centroid than nearly
all texts learned from is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.ngrams import frequencies, unit
from ledgerline.llm.rows import broadcast_if_small, schema_with, with_documents

SIZES = (2, 3)
BITS = 12


@dataclass
class Centroids:
    languages: list[str]
    vectors: np.ndarray
    rarity: np.ndarray
    farthest: float


def clustered(vectors: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids of unit vectors; each start is the vector furthest from those before."""
    centres = unit(vectors.mean(0, keepdims=True))
    while len(centres) < min(count, len(vectors)):
        centres = np.concatenate([centres, vectors[[int((vectors @ centres.T).max(1).argmin())]]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(1)
        centres = unit(np.stack([vectors[nearest == c].sum(0) if (nearest == c).any() else centres[c] for c in range(len(centres))]))
    return centres


def fit(docs: DataFrame, sample: int = 4_000, centroids: int = 4) -> Centroids:
    """Learn from about ``sample`` rows of ``docs`` (doc_id, text, lang), in equal parts for each language.

    Rows without a text or a language are left out; so the languages are those that occur.
    """
    known = docs.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    counts = known.groupBy("lang").count().withColumn("languages", F.expr("count(*) over ()")).withColumnRenamed("lang", "own")
    place = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))  # rows without an id are told apart by text
    wanted = F.pmod(place, F.lit(1 << 30)) * F.col("count") <= F.lit(float(sample)) / F.col("languages") * (1 << 30)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [v.astype("<f2").tobytes() for _, _, block in frequencies(batch.column("text").to_pylist(), SIZES, BITS, letters=True) for v in block]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(vectors, pa.binary())], ["lang", "vector"])

    chosen = known.join(broadcast_if_small(counts), F.col("lang") == F.col("own")).filter(wanted).select("text", "lang")
    rows = sorted(tuple(r) for r in chosen.mapInArrow(measured, "lang string, vector binary").toPandas().itertuples(index=False))
    raw = np.stack([np.frombuffer(v, "<f2") for _, v in rows]).astype(np.float32) if rows else np.zeros((0, 1 << BITS), np.float32)
    rarity = (np.log((len(raw) + 1) / ((raw > 0).sum(0) + 1)) + 1).astype(np.float32)
    vectors, names = unit(raw * rarity), np.array([name for name, _ in rows], object)
    languages, centres = [], [np.zeros((0, 1 << BITS), np.float32)]
    for name in sorted(set(names.tolist())):
        centres.append(clustered(vectors[names == name], centroids))
        languages += [name] * len(centres[-1])
    centres = np.concatenate(centres)
    farthest = float(np.quantile(1 - (vectors @ centres.T).max(1), 0.999)) if len(raw) else 0.0
    return Centroids(languages, centres, rarity, farthest)


def identify(docs: DataFrame, model: Centroids, carry: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` as ``document`` (the columns ``carry``), with ``lang_pred``, ``score`` and ``rejected``.

    ``score`` is the cosine with the nearest centroid. A null text, or one without a letter, is
    ``und`` with score 0 and rejected, and so is every text if nothing was learned. Repeated rows
    give the same result; an empty table gives an empty table.
    """

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.string()).to_pylist()
            names, cosines = ["und"] * len(texts), np.zeros(len(texts))
            lettered = batch.column("lettered").to_pylist()
            for low, high, block in frequencies(texts, SIZES, BITS, letters=True) if model.languages else ():
                cosine = unit(block * model.rarity) @ model.vectors.T
                for row, best in zip(range(low, high), cosine.argmax(1).tolist(), strict=True):
                    if lettered[row]:
                        names[row], cosines[row] = model.languages[best], min(1.0, float(cosine[row - low, best]))
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(names, pa.string()), pa.array(cosines), pa.array(1 - cosines > model.farthest)], ["document", "lang_pred", "score", "rejected"])

    rows = with_documents(docs, carry, lettered=F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return rows.mapInArrow(named, schema_with(rows, "lang_pred string, score double, rejected boolean"))
