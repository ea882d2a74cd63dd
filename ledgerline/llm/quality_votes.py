"""Text quality by the votes of the most similar labelled documents.

Character n-gram vectors are reduced to their main latent-semantic directions. Two numbers join
them, so that junk such as one word repeated lies apart: the length of what the directions leave
out, and how far the text keeps to few n-grams. Every document is
compared with all labelled documents by exact cosines, in blocks of matrix products, and the
labels of the nearest vote with their similarity as weight. The labelled vectors are a bounded
sample, so they can go to every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.ngrams import frequencies, labelled_sample, unit
from ledgerline.llm.rows import schema_with, with_documents

SIZES = (1, 2, 3)
BITS = 12
DIRECTIONS = 64


@dataclass
class Voters:
    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def main_directions(rows: np.ndarray, count: int, rounds: int = 6) -> np.ndarray:
    """The leading right singular vectors, by repeated multiplication of a random start."""
    basis = np.random.default_rng(1).standard_normal((rows.shape[1], min(count + 16, *rows.shape))).astype(np.float32)
    for _ in range(rounds):
        basis = np.linalg.qr(rows.T @ (rows @ basis))[0]
    _, _, turn = np.linalg.svd(rows @ basis, full_matrices=False)
    return (basis @ turn.T)[:, :count]


def latent(rows: np.ndarray, rarity: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Unit vectors of the latent directions, the length outside them and the sameness of the n-grams.

    ``rows`` holds square roots of counts, whose sum is largest when all n-grams differ.
    """
    inside = unit(rows * rarity) @ directions
    outside = np.sqrt(np.maximum(0, 1 - (inside**2).sum(1, keepdims=True)))
    total = np.maximum((rows**2).sum(1, keepdims=True), 1)
    variety = rows.sum(1, keepdims=True) / np.sqrt(total * np.minimum(total, rows.shape[1]))
    return unit(np.concatenate([inside, outside, 2 * (1 - variety)], 1))


def fit(docs: DataFrame, labels: DataFrame, sample: int = 4_000) -> Voters:
    """Voters from at most ``sample`` documents that ``labels`` (doc_id, quality) covers."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [v.astype("<f2").tobytes() for _, _, block in frequencies(batch.column("text").to_pylist(), SIZES, BITS, lower=False) for v in block]
            yield pa.RecordBatch.from_arrays([batch.column("label").cast(pa.int32()), pa.array(vectors, pa.binary())], ["label", "vector"])

    chosen = labelled_sample(docs, labels, "quality", sample).select("text", "label")
    rows = sorted(tuple(r) for r in chosen.mapInArrow(measured, "label int, vector binary").toPandas().itertuples(index=False))
    if not rows:
        return Voters(np.ones(1 << BITS, np.float32), np.zeros((1 << BITS, 1), np.float32), np.zeros((0, 3), np.float32), np.zeros(0))
    raw = np.stack([np.frombuffer(v, "<f2") for _, v in rows]).astype(np.float32)
    rarity = (np.log((len(raw) + 1) / ((raw > 0).sum(0) + 1)) + 1).astype(np.float32)
    directions = main_directions(unit(raw * rarity), DIRECTIONS)
    return Voters(rarity, directions, latent(raw, rarity, directions), np.array([y for y, _ in rows], float))


def score(docs: DataFrame, voters: Voters, neighbours: int = 15, carry: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` as ``document`` (the columns ``carry``), with ``score``, the weighted share of votes for label 1.

    Null and empty texts are compared as texts of spaces; if no labelled document is similar at
    all, or there is none, the score is 0.5. Repeated rows score alike; an empty table gives an
    empty table.
    """
    count = min(neighbours, len(voters.labels))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.full(batch.num_rows, 0.5)
            for low, high, block in frequencies(batch.column("text").cast(pa.string()).to_pylist(), SIZES, BITS, lower=False) if count else ():
                cosine = latent(block, voters.rarity, voters.directions) @ voters.vectors.T
                nearest = np.argpartition(-cosine, count - 1, axis=1)[:, :count]
                weight = np.maximum(np.take_along_axis(cosine, nearest, 1), 0).astype(float)
                total = weight.sum(1)
                scores[low:high] = np.where(total > 0, (weight * voters.labels[nearest]).sum(1) / np.maximum(total, 1e-12), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(np.clip(scores, 0, 1))], ["document", "score"])

    rows = with_documents(docs, carry)
    return rows.mapInArrow(scored, schema_with(rows, "score double"))
