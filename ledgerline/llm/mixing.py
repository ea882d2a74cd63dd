"""Mixing sources to target weights, as a set of shuffled shards.

Every source has a target of words. Its documents are dealt to blocks of about ``BLOCK_WORDS``
words; passes over the blocks, each in a new random order, are drawn until the target is reached,
so a target beyond the source's size repeats documents evenly. The last block is taken in part. Of the
document that meets the target there, all or nothing is taken, whichever ends nearer to it.

The blocks drawn are spread over the shards by a splitting tree. A node has a number of blocks of
each source; it sends half of its room to the left, and how many blocks of each source go there
follows the multivariate hypergeometric distribution, as if all its blocks had been shuffled. The
counts add up exactly at every level, and no step needs the blocks of the corpus in one place.
All randomness is a hash of names and numbers, so reruns agree.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.rows import broadcast_if_small, documents_of, with_documents
from ledgerline.sources.store import checkpoint_root

BLOCK_WORDS = 1 << 16
SHARD_WORDS = 1 << 22
MOST_PASSES = 3
#: A source's blocks are put in order by these many bits of a hash first, then within each value of them.
ORDER_BITS = 14
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """``sizes`` (source, source_size) with ``source_no`` and ``target``.

    Sources in code-point order, null last, take the weights in turn. The targets add up to all
    words. None exceeds ``MOST_PASSES`` times its source's size; what is cut off goes to the
    others by weight. Sources are visited from the one that fills up first: while a source's limit
    is at most its share of what is left, it is full, and the first that is not sets the level.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("fills_at", "source_no")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy(F.lit(0))
    numbered = sizes.withColumn("source_no", F.row_number().over(order) - 1)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.pmod("source_no", F.lit(len(weights))).cast("int") + 1)
    limited = numbered.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(MOST_PASSES)).withColumn("fills_at", F.col("limit") / F.col("weight"))
    words_left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levelled = limited.withColumn("share", words_left / weight_left).withColumn("full", F.col("fills_at") <= F.col("share"))
    level = F.max(F.when(~F.col("full"), F.col("share"))).over(everyone)
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * level)
    return levelled.select("source", "source_no", "source_size", target.alias("target"))


def chance(*parts: Column) -> Column:
    """A number from 0 up to 1 that depends on ``parts`` alone."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 40)) / float(1 << 40)


def named_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def log_factorial(n: Column) -> Column:
    """The logarithm of n!, by Stirling's series for n + 8."""
    above = n + 8.0
    steps = math.prod((n + float(i) for i in range(2, 9)), start=n + 1.0)
    return (above + 0.5) * F.log(above) - above + math.log(2 * math.pi) / 2 + 1 / (12 * above) - 1 / (360 * above * above * above) - F.log(steps)


def hypergeometric(total: Column, quota: Column, room: Column, level: Column) -> Column:
    """How many of ``quota`` special ones are among ``room`` drawn from ``total``, at ``level`` from 0 up to 1.

    Equal steps of ``level`` give each count as often as its probability says. Counts are tried from the
    likeliest one outwards, as far as 12 standard deviations, so the work grows with the square root of ``total``.
    """
    n, k, r = (c.cast("double") for c in (total, quota, room))
    middle = F.floor((r + 1) * (k + 1) / (n + 2)).cast("double")

    def walk(given: Column) -> Column:
        n, k, r, m = (given[c] for c in "nkrm")
        ways = [(k, m), (n - k, r - m)]
        likeliest = F.exp(sum((log_factorial(a) - log_factorial(b) - log_factorial(a - b) for a, b in ways), log_factorial(r) + log_factorial(n - r) - log_factorial(n)))
        width = F.ceil(12 * F.sqrt(r * k / F.greatest(n, F.lit(1.0)) * (n - k) / F.greatest(n, F.lit(1.0)))) + 12
        start = named_once(
            likeliest,
            lambda p: F.struct((level - p).alias("rest"), m.alias("up"), p.alias("p_up"), m.alias("down"), p.alias("p_down"), F.when(level < p, m).alias("found")),
        )

        def outwards(state: Column, _: Column) -> Column:
            up, down, rest = state["up"], state["down"], state["rest"]
            p_up = state["p_up"] * (k - up) * (r - up) / ((up + 1) * (n - k - r + up + 1))
            p_down = state["p_down"] * down * (n - k - r + down) / ((k - down + 1) * (r - down + 1))
            found = F.coalesce(state["found"], F.when(rest < p_up, up + 1), F.when(rest < p_up + p_down, down - 1))
            return F.struct((rest - p_up - p_down).alias("rest"), (up + 1).alias("up"), p_up.alias("p_up"), (down - 1).alias("down"), p_down.alias("p_down"), found.alias("found"))

        return F.aggregate(F.sequence(F.lit(1).cast("long"), width), start, outwards, lambda state: F.coalesce(state["found"], m).cast("long"))

    return named_once(F.struct(n.alias("n"), k.alias("k"), r.alias("r"), middle.alias("m")), walk)


def to_the_left(quotas: Column, room: Column, low: Column, high: Column) -> Column:
    """How many blocks of each source go to the left child, which has room for ``room`` of them."""
    total = F.aggregate(quotas, F.lit(0).cast("long"), lambda a, q: a + q)
    start = F.struct(total.alias("left_over"), room.alias("room"), F.array().cast("array<long>").alias("counts"))

    def one_source(state: Column, quota: Column) -> Column:
        level = chance(F.lit("split"), low, high, F.size(state["counts"]))
        return named_once(
            hypergeometric(state["left_over"], quota, state["room"], level),
            lambda goes: F.struct((state["left_over"] - quota).alias("left_over"), (state["room"] - goes).alias("room"), F.concat(state["counts"], F.array(goes)).alias("counts")),
        )

    return F.aggregate(quotas, start, one_source, lambda state: state["counts"])


def shard_quotas(drawn: DataFrame, shards: int) -> DataFrame:
    """(source_no, shard, quota): the blocks of each source for each shard; ``drawn`` is (source_no, blocks)."""
    entries = F.sort_array(F.collect_list(F.struct("source_no", "blocks")))
    nodes = drawn.agg(entries.alias("all")).select(
        F.col("all.source_no").alias("sources"), F.col("all.blocks").alias("quotas"), F.lit(0).cast("long").alias("low"), F.lit(shards).cast("long").alias("high")
    )
    for _ in range(math.ceil(math.log2(shards))):
        middle = F.floor((F.col("low") + F.col("high") + 1) / 2)
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, q: a + q)
        room = F.floor(total * (middle - F.col("low")) / (F.col("high") - F.col("low")))
        split = nodes.withColumn("middle", middle).withColumn("left", to_the_left(F.col("quotas"), room, F.col("low"), F.col("high")))
        right = F.zip_with("quotas", "left", lambda q, x: q - x)
        children = F.array(F.struct(F.col("left").alias("quotas"), "low", F.col("middle").alias("high")), F.struct(right.alias("quotas"), F.col("middle").alias("low"), "high"))
        nodes = split.select("sources", F.explode(children).alias("child")).select("sources", "child.*").filter("low < high")
    return nodes.select(F.col("low").alias("shard"), F.explode(F.arrays_zip("sources", "quotas")).alias("e")).select("shard", F.col("e.sources").alias("source_no"), F.col("e.quotas").alias("quota"))


def mix(spark: SparkSession, docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), carry: list[str] | None = None) -> DataFrame:
    """Every row of ``docs``, as ``document``, with ``size``, ``source_size``, ``target``, ``taken`` and ``draws``.

    ``size`` counts words (null text: 0), ``target`` is the source's, ``taken`` the words the mix
    takes of the document, repeats counted. ``draws`` has an entry for each time it is taken:
    ``shard`` and ``place`` (sorting a shard by it shuffles the shard). Null sources form one source; repeated
    rows are documents of their own; an empty table gives an empty table.
    """
    checkpoint_root(spark)
    sizes = docs.select("source", "doc_id", word_count(F.col("text")).alias("size")).checkpoint()
    sources = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights).checkpoint()
    known = broadcast_if_small(sources.withColumn("block_count", F.greatest(F.lit(1), F.ceil(F.col("source_size") / BLOCK_WORDS))))

    def in_blocks(rows: DataFrame) -> DataFrame:
        block = F.pmod(F.xxhash64(F.lit("block"), "doc_id"), F.col("block_count"))
        return rows.join(known.withColumnRenamed("source", "own"), F.col("source").eqNullSafe(F.col("own"))).withColumn("block", block)

    blocks = in_blocks(sizes).groupBy("source_no", "block").agg(F.sum("size").alias("block_size"), F.first("target").alias("target"))
    order = F.xxhash64(F.lit("order"), "source_no", "pass", "block")
    passes = F.explode(F.sequence(F.lit(0), F.lit(MOST_PASSES - 1))).alias("pass")
    in_turn = blocks.filter("block_size > 0").select("*", passes).withColumn("order", order).withColumn("step", F.shiftright("order", 64 - ORDER_BITS))
    # Running totals over the blocks in their random order: of whole steps of it first, then within each step.
    before = Window.partitionBy("source_no").orderBy("pass", "step").rowsBetween(Window.unboundedPreceding, -1)
    steps = in_turn.groupBy("source_no", "pass", "step").agg(F.sum("block_size").alias("words"), F.count("*").alias("blocks"))
    steps = steps.select("source_no", "pass", "step", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("words", "blocks")))
    inside = Window.partitionBy("source_no", "pass", "step").orderBy("order", "block")
    offset = F.col("words_before") + F.sum("block_size").over(inside) - F.col("block_size")
    drawn = (
        in_turn.join(steps, ["source_no", "pass", "step"])
        .withColumns({"offset": offset, "draw": F.col("blocks_before") + F.row_number().over(inside)})
        .withColumn("words", F.least("block_size", F.round("target").cast("long") - F.col("offset")))
        .filter("words > 0")
        .select("source_no", "block", "draw", "words")
        .checkpoint()
    )
    shards = max(1, math.ceil((sources.agg(F.sum("source_size")).first()[0] or 0) / SHARD_WORDS))
    quotas = shard_quotas(drawn.groupBy("source_no").agg(F.count("*").alias("blocks")), shards)
    last = F.sum("quota").over(Window.partitionBy("source_no").orderBy("shard"))
    owners = quotas.withColumn("last", last).filter("quota > 0").select("source_no", "shard", F.explode(F.sequence(F.col("last") - F.col("quota") + 1, F.col("last"))).alias("draw"))
    by_block = drawn.join(owners, ["source_no", "draw"]).groupBy("source_no", "block").agg(F.sort_array(F.collect_list(F.struct("draw", "shard", "words"))).alias("block_draws"))

    rows = with_documents(docs, carry, source=F.col("source"), doc_id=F.col("doc_id"), size=word_count(F.col("text"))).drop("text")
    in_block = Window.partitionBy("source_no", "block").orderBy(F.xxhash64(F.lit("document"), "doc_id"), "doc_id", "size")
    placed = in_blocks(rows).withColumn("offset", F.sum("size").over(in_block.rowsBetween(Window.unboundedPreceding, -1))).join(by_block, ["source_no", "block"], "left")
    before = F.coalesce("offset", F.lit(0))
    drawn_blocks = F.coalesce("block_draws", F.array().cast("array<struct<draw:long,shard:long,words:long>>"))
    taken = F.filter(drawn_blocks, lambda d: (F.col("size") > 0) & (2 * (d["words"] - before) >= F.col("size")))
    draws = F.transform(taken, lambda d: F.struct(d["shard"].alias("shard"), F.xxhash64(F.lit("place"), "doc_id", before, d["draw"]).alias("place")))
    result = placed.withColumn("draws", draws)
    return result.select("document", "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken"), "draws")


def mixed_documents(mixed: DataFrame, shuffled: bool = True) -> DataFrame:
    """The mix as documents: one row each time one is taken, in shards and shuffled within each."""
    rows = mixed.select("document", F.explode("draws").alias("d"))
    return documents_of(rows.repartition("d.shard").sortWithinPartitions("d.shard", "d.place") if shuffled else rows)
