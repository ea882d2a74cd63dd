"""Near-duplicate documents by SimHash fingerprints, matched at the words of a covering code.

A fingerprint's 64 bits are cut into two halves of 32. Two fingerprints that differ in at most 4
bits differ in at most 2 bits of one half. The anchors of a half are the codewords of a linear
code of covering radius 4: every half lies within 4 bits of some codeword, its home, and a half
2 bits away from it lies within 4 + 2 bits of that same codeword. So each half visits every
codeword within 6 bits (70 on average), and at each codeword the halves that are at home there are
compared with all visitors. No pair is missed, and there are 262,144 codewords a half, so the
visitors of one are few.

Equal fingerprints are merged before, so a group of copies counts once however large it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.rows import schema_with, with_documents
from ledgerline.operators.graph import connected_components
from ledgerline.sources.store import checkpoint_root

SEED = 42
HALF = 32
RADIUS = 4
PAIRS_AT_ONCE = 1 << 18


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text's word shingles: a bit is set if over half of their XXH64 values set it."""
    joined = b" ".join(text.lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(joined)]
    width = min(shingle, len(starts))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[width - 1 :], strict=False)], "<u8")
    ones = np.zeros(64, np.int64)
    for low in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[low : low + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, carry: list[str] | None = None) -> DataFrame:
    """``document`` (the columns ``carry``) and ``fingerprint`` as a signed long; no words: zero."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py() or b"", shingle) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(np.array(values, np.uint64).view(np.int64))], ["document", "fingerprint"])

    rows = with_documents(docs, carry)
    return rows.mapInArrow(hashed, schema_with(rows, "fingerprint long"))


def code_checks() -> np.ndarray:
    """The parity checks that each of the 32 bits takes part in.

    The code joins the binary Golay code (23 bits, radius 3), a Hamming code (7 bits, radius 1)
    and 2 bits without checks; radii add up to 4.
    """
    golay, rest = [], 1
    for _ in range(23):
        golay.append(rest)
        rest <<= 1
        if rest >> 11:
            rest ^= 0b110001110101
    return np.array([*golay, *(i << 11 for i in range(1, 8)), 0, 0], np.int64)


@cache
def neighbour_table(distance: int) -> tuple[np.ndarray, np.ndarray]:
    """For each outcome of the parity checks, the bit changes of at most ``RADIUS + distance`` bits
    that lead to a codeword, fewest bits first: ``changes[first[outcome]:first[outcome + 1]]``."""
    checks = code_checks()
    changes, outcomes, top = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)], np.full(1, -1)
    for _ in range(RADIUS + distance):
        more = [(changes[-1][top < bit] | (1 << bit), outcomes[-1][top < bit] ^ checks[bit], np.full((top < bit).sum(), bit)) for bit in range(HALF)]
        c, o, top = (np.concatenate(x) for x in zip(*more, strict=True))
        changes.append(c)
        outcomes.append(o)
    outcome = np.concatenate(outcomes)
    order = np.argsort(outcome, kind="stable")
    return np.concatenate(changes)[order], np.searchsorted(outcome[order], np.arange((1 << 14) + 1))


def visits(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, index into ``values``, at home) for both halves of each unsigned fingerprint."""
    changes, first = neighbour_table(distance)
    checks, found = code_checks(), []
    for side in (0, 1):
        half = ((values >> np.uint64(HALF * side)) & np.uint64((1 << HALF) - 1)).astype(np.int64)
        outcome = np.zeros(len(half), np.int64)
        for bit in range(HALF):
            outcome ^= np.where(half >> bit & 1, checks[bit], 0)
        sizes = first[outcome + 1] - first[outcome]
        index = np.repeat(np.arange(len(half)), sizes)
        step = np.arange(len(index)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        anchor = half[index] ^ changes[first[outcome[index]] + step]
        found.append((anchor | (side << HALF), index, step == 0))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def smallest_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct value in the pairs (a, b), and the smallest value that the pairs connect it to."""
    values, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(values))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            return values, values[label]
        label = new


def links_at_anchors(anchor: np.ndarray, node: np.ndarray, home: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Each visitor that a near one is linked to, and the smallest fingerprint that links connect it to.

    Rows are sorted by anchor. Pairs are made and merged ``PAIRS_AT_ONCE`` at a time, so that a dense group of
    near fingerprints takes no more memory than others.
    """
    homes = np.flatnonzero(home)
    low, high = np.searchsorted(anchor, anchor[homes], "left"), np.searchsorted(anchor, anchor[homes], "right")
    done = np.cumsum(high - low)
    begin, found = 0, (np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    while begin < len(homes):
        end = max(begin + 1, int(np.searchsorted(done, (done[begin - 1] if begin else 0) + PAIRS_AT_ONCE, "right")))
        sizes = (high - low)[begin:end]
        x = np.repeat(node[homes[begin:end]], sizes)
        y = node[np.repeat(low[begin:end] - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(x))]
        near = (np.bitwise_count(x ^ y) <= distance) & (x != y)
        if near.any():
            found = smallest_linked(*(np.concatenate(ends) for ends in zip(found, (x[near], y[near]), strict=True)))
        begin = end
    return found


def linked(distinct: DataFrame, distance: int, partitions: int) -> DataFrame:
    """(node, link) rows that connect fingerprints at most ``distance`` bits apart.

    All nodes with one link belong together. Anchors give a row for each linked visitor, not
    for each pair, so a dense group does not multiply.
    """

    def replicated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for low in range(0, len(values), 4096):
                anchor, index, home = visits(values[low : low + 4096], distance // 2)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(values[low + index].view(np.int64)), pa.array(home)], ["anchor", "node", "home"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_anchors(batches):
            found = links_at_anchors(*rows, distance)
            if len(found[0]):
                yield pa.RecordBatch.from_arrays([pa.array(ends.view(np.int64)) for ends in found], ["node", "link"])

    return (
        distinct.repartition(partitions, "node")
        .mapInArrow(replicated, "anchor long, node long, home boolean")
        .repartition(partitions, "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(compared, "node long, link long")
        .distinct()
    )


def whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Batches of rows sorted by anchor, cut anew so that no anchor lies in two of them."""
    held = None
    for batch in batches:
        rows = [batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64), batch.column(2).to_numpy(zero_copy_only=False)]
        held = rows if held is None else [np.concatenate(x) for x in zip(held, rows, strict=True)]
        cut = int(np.searchsorted(held[0], held[0][-1], "left")) if len(held[0]) else 0
        if cut:
            yield tuple(x[:cut] for x in held)
            held = [x[cut:] for x in held]
    if held is not None:
        yield tuple(held)


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 4, distance: int = 4, carry: list[str] | None = None) -> DataFrame:
    """``document``, ``fingerprint`` (signed long), ``component`` and ``component_id`` for every row of ``docs``.

    A component holds the documents that links of at most ``distance`` differing bits connect,
    directly or through others; ``component`` is one of its fingerprints and never null,
    ``component_id`` its smallest doc_id. Texts without words, null ones
    too, have fingerprint zero and link like others. Repeated rows stay, each with its result. A
    component whose ids are all null has a null id.
    """
    checkpoint_root(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = fingerprints(docs, shingle, ["doc_id"]).checkpoint()
    distinct = rows.groupBy(F.col("fingerprint").alias("node")).agg(F.min("document.doc_id").alias("first_id")).checkpoint()
    links = linked(distinct.select("node"), distance, partitions).checkpoint()
    joined = connected_components(spark, links.select("node"), links)
    named = distinct.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_node = named.join(ids, "component").select(F.col("node").alias("fingerprint"), "component", "component_id").checkpoint()
    if carry != ["doc_id"]:  # texts are hashed again rather than stored
        rows = fingerprints(docs, shingle, carry)
    return rows.join(by_node, "fingerprint").select("document", "fingerprint", "component", "component_id")
