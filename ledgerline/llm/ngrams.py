"""Hashed character n-grams of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_CHARS = 1 << 20
FACTOR = np.uint32(0x9E3779B1)
LETTERS = np.array([chr(c).isalpha() for c in range(128)])


def grams(texts: list[str | None], sizes: tuple[int, ...], bits: int, lower: bool = True, letters: bool = False) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, end text, row in that run, feature) of every n-gram, in runs of texts of about ``RUN_CHARS``.

    A feature is a number of ``bits`` bits; n-grams of different sizes share them. Control
    characters count as spaces, and each text has a space on either side. Null counts as empty.
    With ``letters``, every run of ASCII characters other than letters is one space.
    """
    low = 0
    while low < len(texts):
        run, chars = [], 0
        while low + len(run) < len(texts) and (not run or chars < RUN_CHARS):
            text = texts[low + len(run)] or ""
            run.append(f" {text.lower() if lower else text} ")
            chars += len(run[-1])
        codes = np.frombuffer("".join(run).encode("utf-32-le", "surrogatepass"), "<u4")
        codes = np.where(codes < 32, np.uint32(32), codes)
        rows = np.repeat(np.arange(len(run)), [len(t) for t in run])
        if letters:
            spaces = (codes < 128) & ~LETTERS[np.minimum(codes, 127)]
            kept = ~spaces | np.concatenate([[True], ~spaces[:-1] | (rows[1:] != rows[:-1])])
            codes, rows = np.where(spaces, np.uint32(32), codes)[kept], rows[kept]
        found = []
        for size in sizes:
            h = np.full(max(0, len(codes) - size + 1), size, np.uint32)
            for step in range(size):
                h = (h ^ codes[step : step + len(h)]) * FACTOR
                h ^= h >> np.uint32(15)
            whole = rows[: len(h)] == rows[size - 1 : size - 1 + len(h)]
            found.append((rows[: len(h)][whole], (h * FACTOR >> np.uint32(32 - bits))[whole]))
        yield low, low + len(run), *(np.concatenate(x) for x in zip(*found, strict=True))
        low += len(run)


def frequencies(texts: list[str | None], sizes: tuple[int, ...], bits: int, lower: bool = True, letters: bool = False) -> Iterator[tuple[int, int, np.ndarray]]:
    """(first text, end text, texts x features) with the square root of each n-gram's count, 128 texts at a time."""
    for low, high, rows, features in grams(texts, sizes, bits, lower, letters):
        order = np.argsort(rows, kind="stable") if len(sizes) > 1 else slice(None)
        rows, features = rows[order], features[order]
        for begin in range(0, high - low, 128):
            end = min(begin + 128, high - low)
            part = slice(*np.searchsorted(rows, [begin, end]))
            counts = np.bincount(((rows[part] - begin) << bits) | features[part], minlength=(end - begin) << bits)
            yield low + begin, low + end, np.sqrt(counts.reshape(end - begin, 1 << bits).astype(np.float32))


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; zero rows stay zero."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``rows`` documents that have a label, those whose hashed ids come first.

    Null ids and labels are left out; of several labels for one id the largest counts. The sample
    is bounded, so joining it sends no text over the network.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    return docs.select("doc_id", "text").join(F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)), "doc_id")
