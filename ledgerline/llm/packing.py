"""Packing documents into training sequences next to their lexical neighbours.

Documents are tokenized and laid out by content: those that share a heavy term stand side by
side, and ranges of that order are the shards. Texts with very many copies are spread over all shards, as copies
are no use to each other. A shard builds a BM25 inverted index over its documents' tokens, with
document frequencies counted over all documents. A seed document opens a window; the unused documents that BM25 ranks
closest to it, exact copies apart, fill the rest, the last one is cut at the window's end, and what is left of it opens
the next window as its seed. So every window is full, and related documents share one. The tail of
a shard is cut into sequences whose lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.rows import schema_with, with_documents
from ledgerline.sources.store import checkpoint_root

WINDOW = 2048
END = 1
SHARD_BYTES = 8 << 20
QUERY_TERMS = 16
K1, B = 1.2, 0.75
#: A text with more copies than this is spread over the shards, to the places of up to ``PLACES`` other documents.
COPIES = 256
PLACES = 4096
#: The vocabulary's special token; a text that spells it out gets this id.
SPECIAL = {"<|endoftext|>": 50256}
#: How the vocabulary splits text before merging bytes; possessive runs find the same parts sooner.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Stored documents are unpacked in groups of about this many tokens, or of one longer document.
GROUP_TOKENS = 1 << 20


class Tokenizer:
    """A byte-level BPE given by its rank file and, for texts that the fast encoder refuses, the full vocabulary file.

    The files' content travels to the workers, which build the encoders on first use.
    """

    def __init__(self, ranks: str, vocabulary: str):
        with open(ranks, "rb") as f, open(vocabulary, "rb") as g:
            self.ranks, self.vocabulary = f.read(), g.read()
        self.fast = self.full = None

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "vocabulary": self.vocabulary, "fast": None, "full": None}

    def encode(self, text: str) -> np.ndarray:
        """Token ids, those of special tokens that the text spells out included; none are added."""
        if self.fast is None:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.ranks.splitlines())}
            self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # very long runs of white space exceed the stack of its pattern matcher
            self.full = self.full or tokenizers.Tokenizer.from_buffer(self.vocabulary)
            return np.array(self.full.encode(text, add_special_tokens=False).ids, np.uint32)


def default_tokenizer() -> Tokenizer:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return Tokenizer(*(os.path.join(os.environ["TOKENIZER_DIR"], f"byte_bpe_50k.{kind}") for kind in ("tiktoken", "json")))


def counted_pairs(first: np.ndarray, second: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs in ascending order, and how often each stands there; ``second`` is below ``bound``."""
    pairs = first.astype(np.uint32 if (int(first.max()) + 1) * bound < 1 << 32 else np.uint64)
    pairs *= pairs.dtype.type(bound)
    pairs += second.astype(pairs.dtype, copy=False)
    pairs.sort()
    starts = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
    counts, pairs = np.diff(starts, append=len(pairs)), pairs[starts]
    found = pairs // pairs.dtype.type(bound)
    return found.astype(np.int64), (pairs - found * pairs.dtype.type(bound)).astype(np.int64), counts


def owners(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The documents' lengths, and for each of all their tokens the document that it belongs to."""
    lengths = np.array([len(d) for d in documents])
    return lengths, np.repeat(np.arange(len(documents), dtype=np.uint32), lengths)


@dataclass
class Corpus:
    """How many of all documents hold each term, how many documents there are, and their mean length."""

    held: np.ndarray
    documents: int
    length: float

    def weights(self, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """BM25 weights of terms that stand ``counts`` times in documents of these lengths."""
        held = self.held[terms]
        rarity = np.log1p((self.documents - held + 0.5) / (held + 0.5))
        return rarity * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths / self.length))

    def places(self, documents: list[np.ndarray], least: float) -> list[int]:
        """For each document, the two rarest of the heaviest terms that at least ``least`` documents hold, as the upper bits of one number.

        Which term is heaviest changes from one related document to the next, the rarest of several
        less so. Every document holds ``END``.
        """
        lengths, owner = owners(documents)
        owner, terms, counts = counted_pairs(owner, np.concatenate(documents), len(self.held))
        shared = self.held[terms] >= least
        owner, terms, counts = owner[shared], terms[shared], counts[shared]
        weights, found = -self.weights(terms, counts, lengths[owner]), []
        rarity = self.held[terms] << 21 | terms
        for a, b in pairwise(np.searchsorted(owner, np.arange(len(documents) + 1)).tolist()):
            rarest = np.sort(rarity[a:b][np.argsort(weights[a:b], kind="stable")[:QUERY_TERMS]])[:2] & (1 << 21) - 1
            found.append(int(rarest[0]) << 42 | int(rarest[-1]) << 21)
        return found


class Index:
    """A BM25 inverted index over the token ids of a shard's documents."""

    def __init__(self, documents: list[np.ndarray], corpus: Corpus):
        lengths, owner = owners(documents)
        terms, self.docs, counts = counted_pairs(np.concatenate(documents), owner, len(documents))
        self.first = np.searchsorted(terms, np.arange(terms[-1] + 2))
        self.weights = corpus.weights(terms, counts, lengths[self.docs])
        shared = np.flatnonzero(np.diff(self.first)[terms] > 1)  # a term of one document leads nowhere
        holder = self.docs[shared].astype(np.min_scalar_type(len(documents)))
        self.held = shared[np.argsort(holder, kind="stable")]
        self.terms, self.of = terms[self.held], np.searchsorted(self.docs[self.held], np.arange(len(documents) + 1))

    def scores(self, seed: int, lighter: bool = False) -> np.ndarray:
        """Every document's score for the seed's ``QUERY_TERMS`` heaviest terms, or for its ``lighter`` ones."""
        own = slice(self.of[seed], self.of[seed + 1])
        terms = self.terms[own][np.argsort(-self.weights[self.held[own]], kind="stable")]
        terms = terms[QUERY_TERMS:] if lighter else terms[:QUERY_TERMS]
        spans = [slice(self.first[t], self.first[t + 1]) for t in terms.tolist()]
        if not spans:
            return np.zeros(len(self.of) - 1)
        return np.bincount(np.concatenate([self.docs[s] for s in spans]), np.concatenate([self.weights[s] for s in spans]), len(self.of) - 1)


def arranged(documents: list[np.ndarray], window: int, corpus: Corpus) -> list[int]:
    """The order in which the documents fill windows one after another."""
    index, unused, order, filled, opener = Index(documents, corpus), np.ones(len(documents), bool), [], 0, 0
    copies = np.unique([hash(d.tobytes()) for d in documents], return_inverse=True)[1]
    while len(order) < len(documents):
        if filled % window == 0 or not order:  # nothing is left to open this window: take the next document
            while not unused[opener]:
                opener += 1
            seed = opener
            unused[seed] = False
            order.append(seed)
            filled += len(documents[seed])
        else:
            seed = order[-1]
        end = -(-filled // window) * window
        if filled == end:
            continue
        scores, lighter = np.where(unused & (copies != copies[seed]), index.scores(seed), 0), False
        while filled < end and len(order) < len(documents):
            best = int(scores.argmax())
            if scores[best] <= 0 and not lighter:  # all that share a heavy term are used
                scores, lighter = np.where(unused & (copies != copies[seed]), index.scores(seed, lighter=True), 0), True
                continue
            if scores[best] <= 0:
                while not unused[opener]:
                    opener += 1
                best = opener
            unused[best], scores[copies == copies[best]] = False, 0
            order.append(best)
            filled += len(documents[best])
    return order


def pieces(lengths: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(document, start, length, sequence, offset) for documents laid end to end and cut into sequences."""
    ends = np.cumsum(lengths)
    total = int(ends[-1])
    cuts = list(range(window, total + 1, window))
    at = total - total % window
    for bit in reversed(range(window.bit_length())):
        if total % window >> bit & 1:
            at += 1 << bit
            cuts.append(at)
    cuts = np.array(cuts, np.int64)
    stops = np.union1d(ends, cuts)
    starts = np.concatenate([[0], stops[:-1]])
    document, sequence = np.searchsorted(ends, starts, "right"), np.searchsorted(cuts, starts, "right")
    return document, starts - (ends - lengths)[document], stops - starts, sequence, starts - np.concatenate([[0], cuts])[sequence]


def token_ids(rows: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    """The token ids of stored documents."""
    return [np.frombuffer(pa.decompress(t, 4 * n, "zstd"), "<u4") for t, n in zip(rows.column("tokens").to_pylist(), rows.column("doc_tokens").to_pylist(), strict=True)]


def token_groups(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    """The token ids of stored documents in turn, ``GROUP_TOKENS`` or so at a time, however well they are compressed."""
    group = np.cumsum(batch.column("doc_tokens").to_numpy()) // GROUP_TOKENS
    for a, b in pairwise([0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]):
        yield token_ids(batch.slice(a, b - a))


def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of the documents hold each term."""
    held = np.zeros(0, np.int64)
    for documents in (group for batch in batches if batch.num_rows for group in token_groups(batch)):
        found = np.bincount(counted_pairs(np.concatenate(documents), owners(documents)[1], len(documents))[0], minlength=len(held))
        found[: len(held)] += held
        held = found
    terms = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(held[terms])], ["term", "held"])


def cut(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Runs of rows of about ``size`` bytes of text, a quarter more at most, or one longer document."""
    held, most = None, size * 5 // 4
    for batch in batches:
        new = pa.Table.from_batches([batch])
        held = new if held is None else pa.concat_tables([held, new])
        while (ends := np.cumsum(held.column("size").to_numpy()))[-1] > 2 * most and len(ends) > 1:
            rows = min(max(1, int(np.searchsorted(ends, size, "right"))), len(ends) - 1)
            yield held.slice(0, rows)
            held = held.slice(rows)
    if held is not None and held.num_rows:
        rows = min(max(1, int(np.searchsorted(ends, ends[-1] / 2, "right"))), len(ends)) if ends[-1] > most else len(ends)
        yield from (part for part in (held.slice(0, rows), held.slice(rows)) if part.num_rows)


def pack(docs: DataFrame, tokenizer: Tokenizer | None = None, window: int = WINDOW, carry: list[str] | None = None) -> DataFrame:
    """One row for each piece of a document in a sequence of at most ``window`` tokens.

    ``document`` (the columns ``carry``, all but the text by default), ``start`` and ``length`` in
    the document's tokens, ``doc_tokens``, ``sequence_id`` and ``offset`` there, and the piece's
    token ``ids`` as little-endian unsigned 32-bit integers. A document's tokens end with ``END``, so a null or empty text has one
    token. Repeated rows are packed each for itself; an empty table gives an empty table.
    """
    tokenizer = tokenizer or default_tokenizer()
    checkpoint_root(docs.sparkSession)
    columns = [c for c in docs.columns if c != "text"] if carry is None else carry
    rows = with_documents(docs, columns, size=F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"), digest=F.xxhash64("text"))

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [np.append(tokenizer.encode(text or ""), END).astype("<u4") for text in batch.column("text").cast(pa.string()).to_pylist()]
            stored = [pa.array([len(t) for t in tokens], pa.int64()), pa.array([pa.compress(t.tobytes(), "zstd", asbytes=True) for t in tokens], pa.binary())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("document", "size", "digest")), *stored], ["document", "size", "digest", "doc_tokens", "tokens"])

    stored = rows.mapInArrow(tokenized, schema_with(rows, "size long, digest long, doc_tokens long, tokens binary")).checkpoint()
    stored = stored.withColumn("row", F.monotonically_increasing_id())
    total = stored.agg(F.count("*").alias("documents"), F.sum("size").alias("bytes"), F.avg("doc_tokens").alias("length")).first()
    shards, shard_bytes = max(1, math.ceil((total["bytes"] or 0) / SHARD_BYTES)), SHARD_BYTES
    terms = stored.select("doc_tokens", "tokens").mapInArrow(holders, "term long, held long").groupBy("term").agg(F.sum("held").alias("held")).toPandas()
    held = np.zeros(int(terms["term"].max()) + 1 if len(terms) else 0, np.int64)
    held[terms["term"]] = terms["held"]
    corpus = Corpus(held, total["documents"], total["length"] or 1.0)
    least = total["documents"] / shards / 16  # rarer terms bring too few documents together
    copied = np.sort(stored.groupBy("digest").count().filter(F.col("count") > COPIES).toPandas()["digest"].to_numpy(np.int64))
    quantiles = np.zeros(0)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document with its place in the order of content, equal ones in random order, and its shard."""
        bounds = np.interp(np.arange(1, shards) / shards, np.linspace(0, 1, len(quantiles)), quantiles) if len(quantiles) else np.zeros(0)
        for batch in batches:
            spread = np.isin(batch.column("digest").to_numpy(), copied)
            random = np.random.default_rng(batch.column("row")[0].as_py())
            chosen = random.integers(0, max(1, len(quantiles)), len(spread))
            known = quantiles.astype(np.int64) if len(quantiles) else np.full(1, -1)
            own = [place for group in token_groups(batch) for place in corpus.places(group, least)]
            place = np.where(spread, known[chosen], np.array(own, np.int64) | random.integers(0, 1 << 21, len(spread)))
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(np.searchsorted(bounds, place, "right").astype(np.int32)), *batch.columns], ["place", "shard", *batch.schema.names])

    def laid_out(part: DataFrame) -> DataFrame:
        return part.mapInArrow(placed, T.StructType([T.StructField("place", T.LongType()), T.StructField("shard", T.IntegerType()), *part.schema.fields]))

    # The shards' bounds come from a sample of fixed size, so that each place is worked out once. Copies
    # take the places of others and leave the bounds as they are.
    step = max(1, total["documents"] // (4 * PLACES))
    sampled = laid_out(stored.filter(F.pmod(F.xxhash64("row"), F.lit(step)) == 0)).filter("place >= 0")
    quantiles = np.array(sampled.agg(F.percentile_approx("place", [i / PLACES for i in range(PLACES + 1)], 4 * PLACES)).first()[0] or [], float)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for shard in cut(batches, shard_bytes):
            tokens = token_ids(shard)
            order = np.array(arranged(tokens, window, corpus))
            document, start, length, sequence, offset = pieces(np.array([len(tokens[i]) for i in order]), window)
            owner = order[document]
            ids = [tokens[i][a : a + n].tobytes() for i, a, n in zip(owner.tolist(), start.tolist(), length.tolist(), strict=True)]
            sizes = np.array([len(t) for t in tokens])[owner]
            numbers = [pa.array(x.astype(np.int64)) for x in (start, length, sizes, sequence + first, offset)]
            first += int(sequence[-1]) + 1
            found = pa.table([shard.column("document").take(pa.array(owner)), *numbers, pa.array(ids, pa.binary())], names=["document", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            yield from found.to_batches(max_chunksize=1024)

    ordered = laid_out(stored).repartitionById(shards, "shard").sortWithinPartitions("place", "row")
    schema = schema_with(rows, "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
    return ordered.select("document", "size", "doc_tokens", "tokens").mapInArrow(packed, schema)
