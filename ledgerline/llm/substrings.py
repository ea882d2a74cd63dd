"""Removal of long word sequences that an earlier document already holds.

A window of 50 words is a repeat if the same words also start in a document with a smaller id.
Every word under a repeated window is removed. The work goes in three rounds:

1. *Anchors.* Each text is cut into non-overlapping blocks of 25 words, the index, and every
   rolling window of 25 words probes it. Any 50 words contain a whole block, so a repeat always
   gives a hit.
2. *Extension.* Around each hit, every 50-word window is looked up the same way, with the smallest
   document id that holds it. Adjacent repeated windows together make up the maximal repeat.
3. *Cutting.* The words under windows that a smaller document holds are removed.

Texts are dealt to chunks by document id. Each round sends hashes, not texts: a chunk sends each
distinct hash once, as one sorted array for each hash range, and gets back those that others
share. So a passage or a group of copies that fills a third of the corpus costs one entry a chunk.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.rows import schema_with, with_documents
from ledgerline.llm.words import WORD_FACTOR, Words, ranges_hash, runs

CHUNK_BYTES = 6 << 20
LAST = np.iinfo(np.int64).max
#: Probes are compared by the upper 46 bits of their hash; the extension uses all 64.
PROBE_SHIFT = np.uint64(18)


def packed(values: np.ndarray) -> bytes:
    """Ascending unsigned values as the first one and the steps, in 4 bytes each where that is enough."""
    if not len(values):
        return b""
    steps = np.diff(values)
    small = not len(steps) or steps.max() < 1 << 32
    return bytes([4 if small else 8]) + values[:1].tobytes() + steps.astype("<u4" if small else "<u8").tobytes()


def unpacked(value: bytes) -> np.ndarray:
    if not value:
        return np.zeros(0, np.uint64)
    steps = np.frombuffer(value, "<u4" if value[0] == 4 else "<u8", offset=9).astype(np.uint64)
    return np.cumsum(np.concatenate([np.frombuffer(value[1:9], "<u8"), steps]), dtype=np.uint64)


def merged(keys: np.ndarray, *smallest: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in ascending order, and the smallest of each further array for each key."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], *(np.minimum.reduceat(x[order], first) if len(first) else x for x in smallest)


def dealt(hashes: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """Ascending hashes by equal ranges of their values."""
    owner = ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cuts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1], [True]])) if len(owner) else np.zeros(1, np.int64)
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        yield int(owner[low]), slice(low, high)


def table(names: str, rows: list[tuple], types: list[pa.DataType]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) if rows else [[] for _ in types]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names.split())


def texts_of(chunk: pa.Table) -> Iterator[tuple[int, Words, np.ndarray]]:
    """(first row, words, document ids) for runs of rows; a null id counts as larger than all others."""
    ids = chunk.column("id").fill_null(LAST).to_numpy()
    for low, high, data, offsets in runs(chunk.column("text").combine_chunks()):
        yield low, Words(data, offsets), ids[low:high]


def probes(chunk: pa.Table, block: int, buckets: int) -> pa.Table:
    """Each distinct hash of ``block`` words in a chunk; its low bits say whether it starts a block, and whether several documents hold it."""
    found = []
    for _, words, ids in texts_of(chunk):
        at, rows, hashes = words.windows(block)
        found.append((hashes, ids[rows], ((at - words.first[rows]) % block != 0).astype(np.int8)))
    hashes, ids, inner = (np.concatenate(x) for x in zip(*found, strict=True))
    hashes = hashes >> PROBE_SHIFT
    keys, low, high, inner = merged(hashes, ids, ~ids, inner)
    values = (keys << np.uint64(2)) | np.where(inner == 0, np.uint64(2), np.uint64(0)) | (low != ~high).astype(np.uint64)
    number = chunk.column("chunk")[0].as_py()
    rows = [(bucket, number, packed(values[part])) for bucket, part in dealt(keys << PROBE_SHIFT, buckets)]
    return table("bucket chunk keys", rows, [pa.int32(), pa.int32(), pa.binary()])


def shared_blocks(bucket: pa.Table) -> pa.Table:
    """For each chunk, those of its hashes that start a block somewhere and that two documents or more hold."""
    owners, lists = bucket.column("chunk").to_pylist(), [unpacked(x) for x in bucket.column("keys").to_pylist()]
    values = np.concatenate(lists)
    owner = np.repeat(np.array(owners, np.int32), [len(x) for x in lists])
    keys = values >> np.uint64(2)
    distinct, low, high, alone, inner = merged(keys, owner, ~owner, 1 - (values & np.uint64(1)).astype(np.int8), 1 - (values >> np.uint64(1) & np.uint64(1)).astype(np.int8))
    shared = distinct[((low != ~high) | (alone == 0)) & (inner == 0)]
    rows = [(number, packed(common)) for number, own in zip(owners, lists, strict=True) if len(common := np.intersect1d(own >> np.uint64(2), shared, assume_unique=True))]
    return table("chunk keys", rows, [pa.int32(), pa.binary()])


def contains(ascending: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(positions in ``values`` of those that ``ascending`` has, their places in ``ascending``)."""
    if not len(ascending):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)
    hit = np.flatnonzero(ascending[place] == values)
    return hit, place[hit]


def gathered(replies: pa.Table, *columns: str) -> list[np.ndarray]:
    """The arrays that several buckets sent to a chunk, as one in ascending order of the first column."""
    found = [unpacked(x) for x in replies.column(columns[0]).to_pylist()] or [np.zeros(0, np.uint64)]
    order = np.argsort(keys := np.concatenate(found))
    rest = [np.concatenate([np.frombuffer(x, "<i8") for x in replies.column(c).to_pylist()] or [np.zeros(0, np.int64)])[order] for c in columns[1:]]
    return [keys[order], *rest]


def extended(chunk: pa.Table, replies: pa.Table, window: int, block: int, buckets: int) -> pa.Table:
    """Each distinct window around a hit, with the smallest and the largest id that hold it in this chunk."""
    (shared,) = gathered(replies, "keys")
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for _, words, ids in texts_of(chunk):
        hashes = words.hashes()
        at, _, small = words.windows(block, hashes)
        hits = np.zeros(len(words.starts) + 1, np.int64)
        hits[at[contains(shared, small >> PROBE_SHIFT)[0]] + 1] = 1
        hits = np.cumsum(hits)
        rows = np.repeat(np.arange(len(ids)), words.counts())
        start = np.arange(len(rows))
        start = start[start + window <= words.first[1:][rows]]
        start = start[hits[start + window - block + 1] > hits[start]]
        if len(start):
            found.append((ranges_hash(hashes, start, start + window, WORD_FACTOR), ids[rows[start]]))
    hashes, ids = (np.concatenate(x) for x in zip(*found, strict=True))
    keys, low, high = merged(hashes, ids, ~ids)
    number = chunk.column("chunk")[0].as_py() if chunk.num_rows else 0
    rows = [(bucket, number, packed(keys[part]), low[part].tobytes(), (low[part] != ~high[part]).tobytes()) for bucket, part in dealt(keys, buckets)]
    return table("bucket chunk keys ids several", rows, [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()])


def first_holders(bucket: pa.Table) -> pa.Table:
    """For each chunk, the smallest id that holds each of its windows, where a larger id in the chunk holds it too."""
    owners, lists = bucket.column("chunk").to_pylist(), [unpacked(x) for x in bucket.column("keys").to_pylist()]
    ids = [np.frombuffer(x, "<i8") for x in bucket.column("ids").to_pylist()]
    distinct, low = merged(np.concatenate(lists), np.concatenate(ids))
    rows = []
    for number, own, least, several in zip(owners, lists, ids, bucket.column("several").to_pylist(), strict=True):
        first = low[np.searchsorted(distinct, own)]
        told = (first < least) | np.frombuffer(several, bool)
        if told.any():
            rows.append((number, packed(own[told]), first[told].tobytes()))
    return table("chunk keys ids", rows, [pa.int32(), pa.binary(), pa.binary()])


def cut(chunk: pa.Table, replies: pa.Table, window: int) -> pa.Table:
    """Each document with its number of words, the number removed, and the words kept, joined by one space."""
    known, holder = gathered(replies, "keys", "ids")
    totals, removed, kept = [], [], []
    for _, words, ids in texts_of(chunk):
        at, rows, hashes = words.windows(window)
        hit, place = contains(known, hashes)
        hit = hit[holder[place] < ids[rows[hit]]]
        step = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(step, at[hit], 1)
        np.add.at(step, at[hit] + window, -1)
        gone = np.cumsum(step[:-1]) > 0
        raw = words.data.tobytes()
        for row in range(len(ids)):
            low, high = words.first[row], words.first[row + 1]
            own = raw[words.offsets[row] : words.offsets[row + 1]].split()
            drop = gone[low:high]
            totals.append(len(own))
            removed.append(int(drop.sum()))
            kept.append(b" ".join([w for w, d in zip(own, drop.tolist(), strict=True) if not d] if removed[-1] else own))
    columns = [chunk.column("document"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
    return pa.table(columns, names=["document", "n_words", "n_removed", "kept_text"])


def without_repeats(docs: DataFrame, window: int = 50, carry: list[str] | None = None) -> DataFrame:
    """``document`` (the columns ``carry``, all by default), ``n_words``, ``n_removed`` and ``kept_text``.

    ``docs`` needs an integer doc_id and a text. Null and empty texts have no words; rows with the
    same id never remove words from each other; a null id counts as the largest. An empty table
    gives an empty table.
    """
    block = window // 2
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(1, math.ceil(size / CHUNK_BYTES))
    place = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))  # rows without an id are spread by text
    number = F.pmod(place, F.lit(chunks)).cast("int")
    texts = with_documents(docs, carry, id=F.col("doc_id").cast("long"), chunk=number).repartition(chunks, "chunk")
    by_chunk = texts.groupBy("chunk")
    blocks = (
        by_chunk.applyInArrow(lambda t: probes(t, block, chunks), "bucket int, chunk int, keys binary").groupBy("bucket").applyInArrow(shared_blocks, "chunk int, keys binary")
    )
    windows = by_chunk.cogroup(blocks.groupBy("chunk")).applyInArrow(
        lambda t, r: extended(t, r, window, block, chunks), "bucket int, chunk int, keys binary, ids binary, several binary"
    )
    holders = windows.groupBy("bucket").applyInArrow(first_holders, "chunk int, keys binary, ids binary")
    return by_chunk.cogroup(holders.groupBy("chunk")).applyInArrow(lambda t, r: cut(t, r, window), schema_with(texts, "n_words long, n_removed long, kept_text string"))
