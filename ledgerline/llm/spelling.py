"""Grouping of words that differ by one letter, such as misspellings and their usual forms.

Two words are near if one inserted, deleted or replaced letter turns one into the other. That is so
if what they share at the start and at the end is together as long as the longer word but one. One
of the two shared parts is then at least half as long, so only words with the same first or the
same last half need to be compared. Such a group is laid out as two matrices of code points,
padded at the end and at the start, and compared in blocks, all rows against all, column by column.

Groups above ``BLOCK_WORDS`` are cut into blocks and every pair of blocks is a task's work of its own, so no task holds
a large group. What leaves a block is one row a word, not the pairs.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.rows import with_documents
from ledgerline.sources.store import checkpoint_root

#: Letters A-Z and those of the Latin-1 range, whose code points fit in a byte.
LETTERS = "a-zÀ-ÿ"
SHORTEST = 5
RUN = re.compile(f"[{LETTERS}]{{{SHORTEST},}}")
BLOCK_WORDS = 1024
TILE_WORDS = 256
BIN_ROWS = 1 << 14
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 1 << 19
LONG_TEXT = 1 << 22


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): runs of Latin letters of whole texts, A-Z lower-cased, of at least ``SHORTEST`` letters."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def passed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                lowered = (text.as_py() or b"").lower().decode("utf-8", "replace")
                held.update(RUN.findall(lowered) if len(lowered) < LONG_TEXT else (m[0] for m in RUN.finditer(lowered)))
                if len(held) > HELD_WORDS:
                    yield passed_on()
                    held.clear()
        yield passed_on()

    return with_documents(docs, []).select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def shared_lengths(letters: np.ndarray) -> np.ndarray:
    """How many leading columns every row has in common with every other; rows are padded with zeros."""
    same, shared = np.ones((len(letters), len(letters)), bool), np.zeros((len(letters), len(letters)), np.int16)
    for column in letters.T:
        same &= (column[:, None] == column) & (column != 0)
        if not same.any():
            break
        shared += same
    return shared


def near_in_tile(words: list[bytes], group: np.ndarray, block: np.ndarray, longest: np.ndarray, half: np.ndarray, at_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The near pairs among words of the same group, as two arrays of rows; each pair stands there both ways.

    ``longest`` is the length of the longer words of the group; a pair is left to other groups if
    both words are shorter, if both are in the same of two blocks, or if a group by last letters
    has a pair that shares its first half too.
    """
    width = max(map(len, words))
    forward, backward = (np.frombuffer(b"".join(w.ljust(width, b"\0") for w in side), np.uint8).reshape(-1, width) for side in (words, [w[::-1] for w in words]))
    length = np.array([len(w) for w in words])
    start = shared_lengths(forward)
    near = start + shared_lengths(backward) >= longest - 1
    near &= (group[:, None] == group) & ((length[:, None] == longest) | (length == longest))
    near &= (block[:, None] != block) | (block < 0)
    near &= ~(at_end & (start >= half))
    np.fill_diagonal(near, False)
    return np.nonzero(near)


def compared(rows: pa.Table) -> pa.Table:
    """For each word of a bin: how many near words its groups there have, and the most frequent of them."""
    words = [w.encode("latin-1") for w in rows.column("word").to_pylist()]
    number = {c: rows.column(c).to_numpy() for c in ("n", "tile", "block", "longest", "half", "at_end")}
    best_first = np.lexsort((np.argsort(np.argsort(np.array(words, object))), -number["n"]))
    rank = np.empty(len(words), np.int64)
    rank[best_first] = np.arange(len(words))
    order = np.argsort(number["tile"], kind="stable")
    edges = np.append(np.flatnonzero(np.diff(number["tile"][order], prepend=np.nan)), len(order))
    near, best, low = np.zeros(len(words), np.int64), np.full(len(words), len(words)), 0
    while low < len(order):
        high = int(edges[max(np.searchsorted(edges, low, "right"), np.searchsorted(edges, low + TILE_WORDS, "right") - 1)])
        at = order[low:high]
        if len(at) > 1:
            one, other = near_in_tile([words[i] for i in at], *(number[c][at] for c in ("tile", "block", "longest", "half", "at_end")))
            np.add.at(near, at[one], 1)
            np.minimum.at(best, at[one], rank[at[other]])
        low = high
    found = np.flatnonzero(near)
    form = best_first[best[found]]
    column = rows.column("word").combine_chunks()
    return pa.table({"word": column.take(pa.array(found)), "n_near": pa.array(near[found]), "form": column.take(pa.array(form)), "form_n": pa.array(number["n"][form])})


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) of the words that have near ones; ``form`` is the most frequent, then the first, of these."""
    size = F.length("word")

    def keys(longest, at_end):
        half = F.ceil((longest - 1) / 2).cast("int")
        part = F.right("word", half) if at_end else F.left("word", half)
        return F.struct(longest.alias("longest"), half.alias("half"), F.lit(at_end).alias("at_end"), part.alias("part"))

    group = ["longest", "at_end", "part"]
    keyed = words.select("word", "n", F.inline(F.array(*(keys(longest, end) for longest in (size, size + 1) for end in (False, True)))))
    sizes = keyed.groupBy(*group).agg(F.count("*").alias("members")).filter("members > 1").select(*group, F.ceil(F.col("members") / BLOCK_WORDS).alias("blocks"))
    dealt = keyed.join(sizes, group).withColumn("own", F.pmod(F.xxhash64("word"), F.col("blocks")))
    tiled = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    tile = F.xxhash64(*group, F.least("own", "other"), F.greatest("own", "other"))
    # In a tile of two blocks only pairs across them count; a block meets itself in a tile of its own.
    tiled = tiled.select("word", "n", "longest", "half", "at_end", tile.alias("tile"), F.when(F.col("own") == F.col("other"), F.lit(-1)).otherwise(F.col("own")).alias("block"))
    tiled = tiled.checkpoint()
    bins = max(1, math.ceil(tiled.count() / BIN_ROWS))
    found = tiled.groupBy(F.pmod("tile", F.lit(bins)).alias("bin")).applyInArrow(compared, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("form")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n"))


def variants(docs: DataFrame, least: int = 3, ratio: int = 2) -> DataFrame:
    """Every word that stands at least ``least`` times in ``docs``, with its usual form.

    ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. A word's form is its most frequent
    near word, the first in code-point order of several, if that is at least ``ratio`` times as
    frequent, else null. The root follows the forms to the last one. Null and empty texts have no
    words, repeated rows count each for itself, and an empty table gives an empty table.
    """
    checkpoint_root(docs.sparkSession)
    words = word_counts(docs).filter(F.col("n") >= least).checkpoint()
    usual = F.col("form_n") >= ratio * F.col("n")
    formed = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n")
    ).checkpoint()
    roots = formed.filter("form is not null").select("word", F.col("form").alias("root"))
    # Each form is ``ratio`` times as frequent as the word before, which bounds the path; a step doubles what it covers.
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, ratio))))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
