"""The tree of everything that conversations begin with in common.

Conversations whose first turns agree share a path from the root; each distinct sequence of first
turns is a node. Totals over subtrees come from contracting the tree in rounds of joins. Each round
first rakes: leaves give their totals to their parents and go. Then it compresses: of each chain of
nodes with a single child, every other one is taken out and its child linked to its parent. So a
branchy tree and a conversation of a million turns both shrink to the root in a few rounds. At the
end the nodes taken out of chains get their totals from the child that they had.

No step needs a whole conversation in one place: turns are numbered, and hashes of first turns
added up, within ranges of the sorted table, and what comes before a range is added from one row a
range.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.mixing import word_count
from ledgerline.sources.store import checkpoint_root

#: What identifies a sequence of first turns: its length and two hashes.
PLACE = ["depth", "first", "second"]


def with_earlier(rows: DataFrame, total: Callable[[str], Column], columns: list[str]) -> DataFrame:
    """``rows`` with ``earlier_<column>``, a total over the parts of the conversation before the row's own part."""
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(*(total(c).alias(c) for c in columns))
    parts = parts.select("conv_id", "part", *(F.coalesce(total(c).over(earlier), F.lit(0)).alias(f"earlier_{c}") for c in columns))
    return rows.join(parts, ["conv_id", "part"])


def numbered(turns: DataFrame) -> DataFrame:
    """(conv_id, part, position, role, text): turns numbered from 1 in each conversation.

    They are in the order of ``turn``, null first, and those of equal number by role and text. Null
    roles and texts become empty; rows without a conv_id are left out. ``part`` is the range of the
    sorted table that holds a turn.
    """
    checkpoint_root(turns.sparkSession)
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", role, text, F.monotonically_increasing_id().alias("row"))
    order = ["turn", "role", "text", "row"]
    parts = rows.repartitionByRange("conv_id", *order).select("*", F.spark_partition_id().alias("part"), F.lit(1).alias("turns")).checkpoint()
    local = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy(*order))
    ranked = parts.withColumn("local", local)
    return with_earlier(ranked, F.sum, ["turns"]).select("conv_id", "part", (F.col("earlier_turns") + F.col("local")).alias("position"), "role", "text")


def tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and where each conversation ends.

    ``turns`` has conv_id, turn, role and text (see ``numbered`` for nulls and ties); ``conversations``
    may name further conv_ids, which have no turns. A node is ``node``, a struct of the smallest
    conv_id that begins with its turns and their number, with ``parent`` (null for the root),
    ``n_convs``, ``n_children`` and ``words`` in its last turn. An ending is ``node`` and ``conv_id``.
    No conversations give no nodes.
    """
    here = Window.partitionBy("conv_id", "part").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    turn = numbered(turns).select(
        "conv_id", "part", "position", word_count(F.col("text")).alias("words"), *(F.xxhash64(F.lit(seed), "position", "role", "text").alias(name) for seed, name in ((1, "first"), (2, "second")))
    ).checkpoint()
    added = with_earlier(turn.withColumns({f"to_{c}": F.bit_xor(c).over(here) for c in PLACE[1:]}), F.bit_xor, PLACE[1:])
    starts = added.select(
        "conv_id", F.col("position").alias("depth"), "words", *(F.col(f"to_{c}").bitwiseXOR(F.col(f"earlier_{c}")).alias(c) for c in PLACE[1:]), *(F.col(c).alias(f"own_{c}") for c in PLACE[1:])
    ).checkpoint()

    everyone = turn.select("conv_id").distinct()
    if conversations is not None:
        everyone = everyone.union(conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long"))).distinct()
    nothing = [F.lit(0).cast("long").alias(c) for c in (*PLACE, "words", "own_first", "own_second")]
    root = everyone.agg(F.min("conv_id").alias("smallest"), F.count("*").alias("n_convs")).filter("n_convs > 0").select(*nothing[:3], "smallest", "n_convs", *nothing[3:])
    found = starts.groupBy(*PLACE).agg(F.min("conv_id").alias("smallest"), F.count("*").alias("n_convs"), *(F.first(c).alias(c) for c in ("words", "own_first", "own_second")))
    placed = found.union(root).checkpoint()

    name = F.struct(F.col("smallest").alias("conv_id"), F.col("depth").cast("long").alias("depth"))
    above = placed.select(F.col("depth").alias("depth_above"), F.col("first").alias("first_above"), F.col("second").alias("second_above"), name.alias("parent"))
    is_above = (
        (F.col("depth") - 1 == F.col("depth_above")) & (F.col("first").bitwiseXOR(F.col("own_first")) == F.col("first_above")) & (F.col("second").bitwiseXOR(F.col("own_second")) == F.col("second_above"))
    )
    nodes = placed.join(above, is_above, "left").select(name.alias("node"), "parent", "n_convs", "words").checkpoint()
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    last = starts.groupBy("conv_id").agg(F.max_by(F.struct(*PLACE), "depth").alias("last")).select("conv_id", "last.*")
    ends = everyone.join(last, "conv_id", "left").fillna(0, PLACE).join(placed.select(*PLACE, name.alias("node")), PLACE).select("node", "conv_id")
    return nodes.join(children, "node", "left").fillna(0, ["n_children"]), ends


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and the totals of integer ``values`` over its subtree, itself included, by tree contraction.

    ``nodes`` has ``node``, with a field ``depth``, ``parent`` and the values. While the tree shrinks,
    a node's values grow by what was raked below it, and ``between_<value>`` holds what was taken
    out between the node and its present parent. Of a chain, a round takes out the nodes whose depth
    has a certain bit set, if their parents' depth has not: no two neighbours, and half of a long chain.
    """
    between = [f"between_{v}" for v in values]
    left = nodes.select("node", "parent", *values, *(F.lit(0).cast("long").alias(b) for b in between)).checkpoint()
    bits = int(left.agg(F.max("node.depth")).first()[0] or 0).bit_length() or 1
    known, taken_out = [], []
    for step in count():
        # Rake: leaves are done, and their parents take over their values.
        inner = left.filter("parent is not null").groupBy(F.col("parent").alias("inner")).agg(F.count("*").alias("children"))
        linked = left.join(inner, F.col("node") == F.col("inner"), "left").drop("inner").checkpoint()
        leaf = F.col("children").isNull() & F.col("parent").isNotNull()
        known.append(linked.filter(leaf).select("node", *values))
        gains = linked.filter(leaf).groupBy(F.col("parent").alias("inner")).agg(*(F.sum(F.col(v) + F.col(b)).alias(f"gain_{v}") for v, b in zip(values, between, strict=True)))
        raked = linked.filter(~leaf).join(gains, F.col("node") == F.col("inner"), "left").withColumns({v: F.col(v) + F.coalesce(f"gain_{v}", F.lit(0)) for v in values})

        # Compress: nodes with one child, itself no leaf, leave their chain.
        bit = [F.getbit(F.col(f"{end}.depth"), F.lit(step % bits)) for end in ("node", "parent")]
        goes = F.coalesce((F.col("children") == 1) & F.col("inner").isNull() & (bit[0] == 1) & (bit[1] == 0), F.lit(False))
        gone = raked.filter(goes).select(F.col("node").alias("gone"), F.col("parent").alias("above"), *(F.col(c).alias(f"gone_{c}") for c in (*values, *between)))
        spliced = raked.filter(~goes).join(gone, F.col("parent") == F.col("gone"), "left")
        left = spliced.select(
            "node", F.coalesce("above", "parent").alias("parent"), *values, "gone",
            *((F.col(b) + F.coalesce(F.col(f"gone_{v}") + F.col(f"gone_{b}"), F.lit(0))).alias(b) for v, b in zip(values, between, strict=True)),
            *((F.col(b) + F.col(f"gone_{v}")).alias(f"over_{v}") for v, b in zip(values, between, strict=True)),
        ).checkpoint()
        size = left.agg(F.count("*").alias("nodes"), F.count("gone").alias("gone")).first()
        if size["gone"]:
            taken_out.append(left.filter("gone is not null").select("gone", F.col("node").alias("child"), *(f"over_{v}" for v in values)))
        left = left.select("node", "parent", *values, *between)
        if size["nodes"] <= 1:
            break
    totals = reduce(DataFrame.union, [*known, left.select("node", *values)])
    for chain in reversed(taken_out):
        found = chain.join(totals, F.col("child") == F.col("node")).select(F.col("gone").alias("node"), *((F.col(v) + F.col(f"over_{v}")).alias(v) for v in values))
        totals = totals.union(found.checkpoint())
    return totals


def joined_ids_sha256(ends: DataFrame) -> DataFrame:
    """For each node, the SHA-256 of the ids of the conversations that end there, ascending and joined by commas.

    A node's ids stream through the digest in sorted order; no list of them is held.
    """

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            top, depth, ids = (batch.column(c).to_numpy() for c in ("top", "depth", "conv_id"))
            starts = np.flatnonzero(np.concatenate([[True], (top[1:] != top[:-1]) | (depth[1:] != depth[:-1])])) if len(ids) else []
            done = []
            for low, high in zip(starts, [*starts[1:], len(ids)], strict=False):
                if (top[low], depth[low]) != node:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (top[low], depth[low]), hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(",".join(map(str, ids[low:high].tolist())).encode())
            yield rows(done)
        yield rows([(*node, digest.hexdigest())] if node else [])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = zip(*done, strict=True) if done else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], ["top", "depth", "ends_sha256"])

    listed = ends.select(F.col("node.conv_id").alias("top"), F.col("node.depth").alias("depth"), "conv_id")
    ordered = listed.repartition("top", "depth").sortWithinPartitions("top", "depth", "conv_id")
    return ordered.mapInArrow(digested, "top long, depth long, ends_sha256 string").select(F.struct(F.col("top").alias("conv_id"), "depth").alias("node"), "ends_sha256")
