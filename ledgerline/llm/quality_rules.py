"""Quality rules: document statistics judged by gradient-boosted trees after two fixed rules.

A document with under ten words, or with over a fifth of its words in repeated five-word windows,
fails at once. The others are judged by trees trained on a bounded sample of labelled documents;
more symbols, repeated lines or repeated words can never raise a document's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import boosting
from ledgerline.llm.rows import schema_with, with_documents
from ledgerline.llm.words import Words, runs

WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What the trees see, and how each may move the score: -1 never upwards, 0 freely.
FEATURES = {
    "log_words": 0,
    "chars_a_word": 0,
    "symbols_a_word": -1,
    "repeated_lines_share": -1,
    "repeated_words_share": -1,
    "capitals_share": 0,
    "digits_share": 0,
    "marks_share": -1,
}
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CONTINUED = (np.arange(256) & 0xC0) == 0x80
CAPITALS = np.isin(np.arange(256), list(range(65, 91)))
DIGITS = np.isin(np.arange(256), list(range(48, 58)))
MARKS = np.isin(np.arange(256), [c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"-()?"])


def repeated_words(words: Words) -> np.ndarray:
    """Per text: words inside five-word windows that occur twice or more in that text."""
    at, rows, hashes = words.windows(WINDOW)
    keys = hashes ^ (rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    step = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(step, at[twice], 1)
    np.add.at(step, at[twice] + WINDOW, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(step[:-1]) > 0)])
    return covered[words.first[1:]] - covered[words.first[:-1]]


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def statistics(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(rows x COUNTS, rows x FEATURES) of a binary column of texts; null counts as empty."""
    counts, features = np.zeros((len(column), len(COUNTS)), np.int64), np.zeros((len(column), len(FEATURES)))
    for low, high, data, offsets in runs(column):
        words = Words(data, offsets)

        def total(kind: np.ndarray, data: np.ndarray = data, offsets: np.ndarray = offsets) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(kind[data])])
            return sums[offsets[1:]] - sums[offsets[:-1]]

        white = total(np.isin(np.arange(256), [9, 10, 11, 12, 13, 32]))
        raw = data.tobytes()
        lines = np.array([repeated_lines(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], np.int64)
        n, chars = words.counts(), np.diff(offsets) - total(CONTINUED) - white
        counts[low:high] = np.stack([n, chars, total(SYMBOLS), lines, repeated_words(words)], 1)
        n, chars = np.maximum(n, 1), np.maximum(chars, 1)
        breaks = 1 + total(np.arange(256) == 10)
        features[low:high] = np.stack(
            [np.log1p(n), chars / n, counts[low:high, 2] / n, lines / breaks, counts[low:high, 4] / n, total(CAPITALS) / chars, total(DIGITS) / chars, total(MARKS) / n], 1
        )
    return counts, features


def fit(docs: DataFrame, labels: DataFrame, sample: int = 12_000) -> boosting.Trees:
    """Trees trained on at most ``sample`` documents that ``labels`` (doc_id, quality) covers.

    The documents are those whose hashed ids come first, so reruns train on the same ones. Rows
    with a null id or label are left out; the sample is small enough to send to every executor.
    """
    chosen = (
        labels.select("doc_id", F.col("quality").alias("label")).dropna().groupBy("doc_id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, features = statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("label").cast(pa.int32()), pa.array(list(features), pa.list_(pa.float64()))], ["label", "features"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = texts.select("text", "label").mapInArrow(measured, "label int, features array<double>").toPandas()
    x = np.array(rows["features"].tolist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort(x.T)  # the trees then do not depend on the order in which rows arrived
    return boosting.train(x[order], rows["label"].to_numpy(float)[order], np.array(list(FEATURES.values())))


def judge(docs: DataFrame, trees: boosting.Trees, carry: list[str] | None = None, threshold: float = 0.5) -> DataFrame:
    """Every row of ``docs``, as the struct ``document``, with its counts, ``base_failed``, ``score`` and ``kept``.

    ``document`` holds the columns ``carry`` (all by default). A null or empty text has no words
    and fails; repeated rows are judged alike; an empty table gives an empty table.
    """

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, features = statistics(batch.column("text"))
            failed = (counts[:, 0] < LEAST_WORDS) | (100 * counts[:, 4] > MOST_REPEATED_PERCENT * counts[:, 0])
            score = trees.predict(features)
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), *(pa.array(c) for c in counts.T), pa.array(failed), pa.array(score), pa.array(~failed & (score >= threshold))],
                ["document", *COUNTS, "base_failed", "score", "kept"],
            )

    rows = with_documents(docs, carry)
    return rows.mapInArrow(judged, schema_with(rows, f"{', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, score double, kept boolean"))
