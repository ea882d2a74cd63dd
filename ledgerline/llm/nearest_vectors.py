"""Nearest vectors by shifted space-filling curves, completed to the exact answer.

Vectors are projected onto a few random directions, shifted, and ordered along a Hilbert curve;
several curves with their own directions and shifts make up for places where one curve parts
neighbours. Spark range-partitions each ordering. A query is compared with the vectors that stand
next to it on every curve; the merged and reranked result gives the distance that its tenth
neighbour has at most. The ranges of the first curve then act as cells: a query searches exactly
those cells that could hold a vector closer than that. Copies of a vector share one place on a curve
and are split over cells by id. Clustered vectors leave few such cells;
vectors without structure leave many, and the answer is exact either way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.sources.store import checkpoint_root

CURVES = 3
DIRECTIONS = 6
BITS = 10
CELL_ROWS = 4096
QUERY_BLOCK = 4096
NEIGHBOURHOOD = 128
FOUND = "query_id long, vec_id long, score double"


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points whose coordinates have ``bits`` bits.

    From the highest bit down, each coordinate either flips or swaps the lower bits of the first
    one, which turns the sub-cube so that the curve enters it where it left the one before; the
    Gray code of the result, read across the coordinates, is the place.
    """
    x = points.T.astype(np.int64).copy()
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for axis in range(len(x)):
            set_here = (x[axis] >> bit & 1).astype(bool)
            swap = np.where(set_here, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(set_here, low, swap)
            if axis:
                x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flips = np.zeros(x.shape[1], np.int64)
    for bit in reversed(range(1, bits)):
        flips ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flips
    keys = np.zeros(x.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for axis in range(len(x)):
            keys = keys << 1 | (x[axis] >> bit & 1)
    return keys


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(values), -1)


def closest(query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the ``count`` vectors nearest to a query, ties to the smaller id."""
    distance = np.sqrt(((vectors - query) ** 2).sum(1))
    distance[ids == own] = np.inf
    if len(ids) > count:
        near = np.flatnonzero(distance <= np.partition(distance, count - 1)[count - 1])
    else:
        near = np.arange(len(ids))
    near = near[np.isfinite(distance[near])]
    near = near[np.lexsort((ids[near], distance[near]))][:count]
    return ids[near], distance[near]


def found_rows(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.Table:
    queries = np.repeat(np.array([q for q, _, _ in found], np.int64), [len(i) for _, i, _ in found])
    ids, scores = (np.concatenate([f[k] for f in found]) if found else np.zeros(0) for k in (1, 2))
    return pa.table([pa.array(queries), pa.array(ids.astype(np.int64)), pa.array(scores.astype(float))], names=["query_id", "vec_id", "score"])


def extent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The centre of a task's only cell, and the distance of the vector farthest from it."""
    rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if rows is not None and rows.num_rows:
        own = matrix(rows.column("embedding"))
        centre = own.mean(0)
        radius = np.sqrt(((own - centre) ** 2).sum(1).max())
        yield pa.RecordBatch.from_arrays([rows.column("cell")[:1].combine_chunks(), pa.array([centre.tolist()]), pa.array([radius])], ["cell", "centre", "radius"])


def within_reach(queries: pa.Table, cells: pa.Table) -> pa.Table:
    """The pairs of a query and a cell that could hold a vector within the query's ``reach``."""
    found = [np.zeros((2, 0), np.int64)]
    if queries.num_rows and cells.num_rows:
        asking, centres, radius = matrix(queries.column("query")), matrix(cells.column("centre")), cells.column("radius").to_numpy()
        ids, numbers, reach = queries.column("query_id").to_numpy(), cells.column("cell").to_numpy(), queries.column("reach").to_numpy()
        for at, query in enumerate(asking):
            near = numbers[np.sqrt(((centres - query) ** 2).sum(1)) - radius <= reach[at] + 1e-9]
            found.append(np.stack([np.full(len(near), ids[at]), near]))
    query_ids, near = np.concatenate(found, axis=1)
    return pa.table([pa.array(query_ids), pa.array(near.astype(np.int32))], names=["query_id", "cell"])


def nearest(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` best distinct rows of each query, with their ``rank`` from 1."""
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def search(spark: SparkSession, vectors: DataFrame, every: int = 100, count: int = 10, sample: int = 5_000) -> DataFrame:
    """(query_id, rank, vec_id, score): for every row whose vec_id ``every`` divides, the ``count`` nearest others.

    ``vectors`` has vec_id and embedding; the score is the Euclidean distance. Rows without an id
    take no part, nor do vectors that are null, zero, of another length than most, or that hold a
    null or non-finite number. Repeated ids are one neighbour at their smallest distance, and a
    query's own id never is. The curves' scale is fitted to at most ``sample`` rows.
    """
    checkpoint_root(spark)
    value = F.col("embedding")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("embedding")).filter(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False)))
    lengths = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.filter(F.size("embedding") == lengths["n"])
    cells = math.ceil(lengths["count"] / CELL_ROWS)

    fitted = matrix(pa.array(usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toPandas()["embedding"].tolist()))
    random = np.random.default_rng(3)
    views = []
    for _ in range(CURVES):
        directions = random.standard_normal((lengths["n"], DIRECTIONS)) / math.sqrt(lengths["n"])
        seen = fitted @ directions
        views.append((directions, seen.mean(0) - 4 * seen.std(0) - random.random(DIRECTIONS) * seen.std(0), 10 * seen.std(0) + 1e-12))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = matrix(batch.column("embedding"))
            for curve, (directions, low, width) in enumerate(views):
                places = np.clip((own @ directions - low) / width * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), curve, np.int32)), pa.array(hilbert_keys(places, BITS)), *batch.columns], ["curve", "key", "vec_id", "embedding"])

    def beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            curves, ids, own = batch.column("curve").to_numpy(), batch.column("vec_id").to_numpy(), matrix(batch.column("embedding"))
            if held is not None:
                curves, ids, own = (np.concatenate(x) for x in zip(held, (curves, ids, own), strict=True))
            held = curves[-2 * NEIGHBOURHOOD :], ids[-2 * NEIGHBOURHOOD :], own[-2 * NEIGHBOURHOOD :]
            found = []
            for at in np.flatnonzero(ids % every == 0).tolist():
                near = slice(max(0, at - NEIGHBOURHOOD), at + NEIGHBOURHOOD + 1)
                same = curves[near] == curves[at]
                found.append((int(ids[at]), *closest(own[at], own[near][same], ids[near][same], int(ids[at]), count)))
            yield from found_rows(found).to_batches()

    ordered = usable.mapInArrow(keyed, f"curve int, key long, vec_id long, embedding {usable.schema['embedding'].dataType.simpleString()}").repartitionByRange(cells * CURVES, "curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id")
    stored = ordered.withColumn("cell", F.spark_partition_id()).checkpoint()
    first = nearest(stored.select("curve", "vec_id", "embedding").mapInArrow(beside, FOUND), count).checkpoint()

    reach = first.groupBy("query_id").agg(F.when(F.count("*") >= count, F.max("score")).otherwise(float("inf")).alias("reach"))
    one_curve = stored.filter("curve = 0")
    asked = one_curve.filter(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query")).dropDuplicates(["query_id"]).join(reach, "query_id", "left")
    asked = asked.withColumn("reach", F.coalesce("reach", F.lit(float("inf"))))
    blocks = math.ceil(max(1, asked.count()) / QUERY_BLOCK)
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))

    # A query is first compared with the cells' centres, and travels only to cells that could hold a nearer vector.
    centres = one_curve.select("cell", "embedding").mapInArrow(extent, "cell int, centre array<double>, radius double").checkpoint()
    groups = math.ceil(cells / QUERY_BLOCK)
    compared = centres.withColumn("part", F.pmod("cell", F.lit(groups))).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    asking = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    pairs = asking.groupBy("part", "block").cogroup(compared.groupBy("part", "block")).applyInArrow(within_reach, "query_id long, cell int")
    visits = pairs.join(asked.select("query_id", "query", "block"), "query_id").checkpoint()
    searched = one_curve.select("cell", "vec_id", "embedding").join(visits.select("cell", F.col("block").alias("asked_by")).distinct(), "cell")

    def in_cell(cell: pa.Table, queries: pa.Table) -> pa.Table:
        if not cell.num_rows or not queries.num_rows:
            return found_rows([])
        ids, own, asking = cell.column("vec_id").to_numpy(), matrix(cell.column("embedding")), matrix(queries.column("query"))
        return found_rows([(q, *closest(asking[at], own, ids, q, count)) for at, q in enumerate(queries.column("query_id").to_pylist())])

    rest = searched.groupBy("cell", "asked_by").cogroup(visits.groupBy("cell", "block")).applyInArrow(in_cell, FOUND)
    return nearest(first.select("query_id", "vec_id", "score").union(rest), count).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
