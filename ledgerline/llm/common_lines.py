"""Removal of lines that many documents share, such as menus, licenses and signatures.

The index of a corpus tells in how many documents each line stands. It is cut into shards by the
lines' hashes. A shard is a minimal perfect hash over its distinct lines, which gives each line a
slot of its own, and two arrays over the slots: a fingerprint, which tells lines that the index has
never seen, and the number of documents. That takes about 9 bytes a line and no line's text.

Documents are dealt to chunks. A chunk sends each distinct line once, as a 64-bit hash in one
array for each shard, and gets back those that are common. So a line that every document holds, or
a group of copies that fills a third of the corpus, costs one entry a chunk.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.rows import schema_with, with_documents
from ledgerline.llm.words import mixed
from ledgerline.sources.store import checkpoint_root

CHUNK_BYTES = 8 << 20
CHUNKS_IN_PARTITION = 8
SHARD_LINES = 1 << 20
WHITE_SPACE = b" \t\n\v\f\r"
#: What tells the hashes of one level from those of another. Each level has a fifth to a half of the keys of the one before.
LEVELS = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64)
#: How a shard of the index is stored.
INDEX = "shard long, levels array<binary>, fingerprints binary, documents binary"


@dataclass
class PerfectHash:
    """Distinct 64-bit keys numbered from 0 without gaps, in about 4 bits a key.

    Each level is an array of bits, twice as many as there are keys left. A key that meets no other
    at its place there sets the bit, and the bits set before it are its number; the others go on to
    the next level.
    """

    levels: list[np.ndarray]

    @staticmethod
    def place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys ^ LEVELS[level]) % np.uint64(size)).astype(np.int64)

    @classmethod
    def over(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = -(-2 * len(keys) // 8) * 8
            at = cls.place(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone))
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; one that is not among the keys gets any number, or -1."""
        found, left, before = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, packed in enumerate(self.levels):
            bits = np.unpackbits(packed).astype(bool)
            ranks = np.cumsum(bits)
            at = self.place(keys[left], level, len(bits))
            hit = bits[at]
            found[left[hit]] = before + ranks[at[hit]] - 1
            left, before = left[~hit], before + int(ranks[-1])
        return found


@dataclass
class Shard:
    """The lines of one range of hashes: their slots, and by slot a fingerprint and a number of documents."""

    slots: PerfectHash
    fingerprints: np.ndarray
    documents: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, documents: np.ndarray) -> Shard:
        """From keys, which may repeat, and the documents to add up for each."""
        distinct = np.unique(keys)
        hashed = PerfectHash.over(distinct)
        fingerprints, counts = np.zeros(len(distinct), np.uint32), np.zeros(len(distinct), np.int64)
        fingerprints[hashed.slots(distinct)] = distinct.astype(np.uint32)
        np.add.at(counts, hashed.slots(keys), documents)
        return cls(hashed, fingerprints, counts.astype(np.uint32))

    @classmethod
    def stored(cls, row: dict) -> Shard:
        """A shard read from its row in a table."""
        levels = [np.frombuffer(level, np.uint8) for level in row["levels"]]
        return cls(PerfectHash(levels), *(np.frombuffer(row[c], "<u4") for c in ("fingerprints", "documents")))

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """In how many documents each line stands, 0 for lines that the index doesn't have."""
        if not len(self.documents):
            return np.zeros(len(keys), np.int64)
        slots = self.slots.slots(keys)
        return np.where((slots >= 0) & (self.fingerprints[slots] == keys.astype(np.uint32)), self.documents[slots], 0)


def line_hashes(lines: list[bytes]) -> np.ndarray:
    """Two 64-bit hashes of each line without outer white space and A-Z lower-cased; zeros for lines that are then empty."""
    keys = (line.strip(WHITE_SPACE) for line in lines)
    return np.frombuffer(b"".join(xxhash.xxh3_128_digest(k) if k else bytes(16) for k in keys), ">u8").astype(np.uint64).reshape(-1, 2)


def texts_of(chunk: pa.Table) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Each text's lines as they are, and their hashes."""
    for text in chunk.column("text"):
        raw = text.as_py() or b""
        yield raw.split(b"\n"), line_hashes(raw.lower().split(b"\n"))


def sent(chunk: pa.Table, shards: int) -> pa.Table:
    """A chunk's distinct lines for each shard, with the number of its documents that hold them."""
    found = np.concatenate([np.unique(hashes, axis=0) for _, hashes in texts_of(chunk)])
    found, documents = np.unique(found[found.any(axis=1)], axis=0, return_counts=True)
    shard = (found[:, 0] % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    used = np.flatnonzero(np.diff(cuts))
    parts = [order[cuts[s] : cuts[s + 1]] for s in used]
    number = chunk.column("chunk")[0].as_py()
    return pa.table(
        {
            "shard": pa.array(used, pa.int64()),
            "chunk": pa.array([number] * len(used), pa.int64()),
            "keys": pa.array([found[p, 1].tobytes() for p in parts], pa.binary()),
            "documents": pa.array([documents[p].astype("<i4").tobytes() for p in parts], pa.binary()),
        }
    )


def indexed(lines: pa.Table) -> pa.Table:
    """One shard of the index, from all that the chunks sent to it."""
    keys, documents = (np.frombuffer(b"".join(lines.column(c).to_pylist()), t) for c, t in (("keys", "<u8"), ("documents", "<i4")))
    shard = Shard.of(keys, documents)
    levels = pa.array([[level.tobytes() for level in shard.slots.levels]], pa.list_(pa.binary()))
    arrays = [pa.array([a.astype("<u4").tobytes()], pa.binary()) for a in (shard.fingerprints, shard.documents)]
    return pa.table([lines.column("shard").slice(0, 1), levels, *arrays], names=["shard", "levels", "fingerprints", "documents"])


def looked_up(lines: pa.Table, index: pa.Table, least: int) -> pa.Table:
    """For each chunk, those of its lines in a shard that at least ``least`` documents hold."""
    rows = []
    if index.num_rows:
        shard = Shard.stored(index.to_pylist()[0])
        for chunk, keys in zip(lines.column("chunk").to_pylist(), lines.column("keys"), strict=True):
            own = np.frombuffer(keys.as_py(), "<u8")
            common = own[shard.counts(own) >= least]
            if len(common):
                rows.append((chunk, common.tobytes()))
    return pa.table({"chunk": pa.array([c for c, _ in rows], pa.int64()), "keys": pa.array([k for _, k in rows], pa.binary())})


def cut(chunk: pa.Table, common: pa.Table) -> pa.Table:
    """Each document with its number of lines, the number dropped, and the lines kept."""
    known = np.unique(np.frombuffer(b"".join(common.column("keys").to_pylist()), "<u8"))
    totals, dropped, kept = [], [], []
    for lines, hashes in texts_of(chunk):
        gone = np.isin(hashes[:, 1], known) & hashes.any(axis=1)
        totals.append(len(lines))
        dropped.append(int(gone.sum()))
        kept.append(b"\n".join([line for line, g in zip(lines, gone.tolist(), strict=True) if not g] if dropped[-1] else lines))
    columns = [pa.array(totals, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
    return pa.table([chunk.column("document"), *columns], names=["document", "n_lines", "n_dropped", "kept_text"])


class Lines:
    """The documents of a table in chunks, and what they send to the ``shards`` of an index."""

    def __init__(self, docs: DataFrame, carry: list[str] | None = None, shards: int | None = None):
        checkpoint_root(docs.sparkSession)
        breaks = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
        total = docs.agg(F.sum(F.octet_length("text")).alias("bytes"), (F.sum(breaks) + F.count("*")).alias("lines")).first()
        chunks = max(1, math.ceil((total["bytes"] or 0) / CHUNK_BYTES))
        self.shards = shards or max(1, math.ceil((total["lines"] or 0) / SHARD_LINES))
        number = F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks))
        self.texts = with_documents(docs, carry, chunk=number).repartition(math.ceil(chunks / CHUNKS_IN_PARTITION), "chunk")
        shards = self.shards
        self.sent = self.texts.groupBy("chunk").applyInArrow(lambda t: sent(t, shards), "shard long, chunk long, keys binary, documents binary").checkpoint()

    def index(self) -> DataFrame:
        """One row for each shard that holds a line."""
        return self.sent.groupBy("shard").applyInArrow(indexed, INDEX)


def without_common_lines(docs: DataFrame, least: int = 10, carry: list[str] | None = None) -> DataFrame:
    """``document`` (the columns ``carry``, all by default), ``n_lines``, ``n_dropped`` and ``kept_text``.

    Lines are compared without white space at their ends and with A-Z lower-cased. Those that
    at least ``least`` rows of ``docs`` hold are dropped wherever they stand; lines of white space
    alone always stay. A null or empty text is one empty line. Repeated rows count as documents of their own; an empty table
    gives an empty table.
    """
    lines = Lines(docs, carry)
    common = lines.sent.groupBy("shard").cogroup(lines.index().groupBy("shard")).applyInArrow(lambda t, i: looked_up(t, i, least), "chunk long, keys binary")
    return lines.texts.groupBy("chunk").cogroup(common.groupBy("chunk")).applyInArrow(cut, schema_with(lines.texts, "n_lines long, n_dropped long, kept_text string"))
