"""Nearest neighbours by largest inner product, with multiprobe p-stable hashing.

Vectors are scaled into the unit ball and lifted onto the sphere, where the largest inner product is the
least distance.  A table hashes a vector by the cells that a few random projections fall in.  A query visits
the buckets around its own in the order of their estimated chance to hold a vector at distance ``reach``,
until the chances add up to ``success``.  The candidates of all tables are merged, and scored exactly.

Every valid vector is in every table.  Of equal vectors only the first ``k + 1`` can be among the nearest,
so no more are indexed.  Crowded buckets are searched in blocks of vectors and of queries.  Queries that
find fewer than ``k`` vectors are searched against all vectors in the same way.

Vectors that are null, zero, of another length than most, or hold a null or non-finite number take no part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixlens.llm.tiles import by_tile
from mixlens.sources.sinks import materialize

FOUND = "query_id long, vec_id long, score double"


class Table:
    """One set of random projections and their cells."""

    def __init__(self, number: int, dims: int, projections: int, cell: float, seed: int):
        rng = np.random.default_rng([seed, number])
        self.number, self.cell = number, cell
        self.lines, self.shift = rng.normal(size=(dims + 1, projections)), rng.uniform(0, cell, projections)
        self.weights = rng.integers(1 << 62, size=projections)

    def place(self, points: np.ndarray) -> np.ndarray:
        return points @ self.lines + self.shift

    def bucket(self, cells: np.ndarray) -> np.ndarray:
        return (cells.astype(np.int64) * self.weights).sum(axis=-1) + self.number

    def probes(self, point: np.ndarray, reach: float, success: float) -> np.ndarray:
        """The buckets to visit for one query, likeliest first."""
        chances, cells = [], []
        for x in self.place(point):
            near = np.arange(math.floor((x - 3 * reach) / self.cell), math.floor((x + 3 * reach) / self.cell) + 1)
            edges = np.append(near, near[-1] + 1) * self.cell - x
            chances.append(np.diff([0.5 * math.erf(e / reach / math.sqrt(2)) for e in edges]))
            cells.append(near)
        joint = np.array([math.prod(c) for c in product(*chances)])
        order = np.argsort(-joint, kind="stable")
        order = order[: int(np.searchsorted(np.cumsum(joint[order]), success)) + 1]
        return self.bucket(np.array(list(product(*cells)))[order])


def valid_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``vector`` and its ``norm``, for the vectors that take part."""
    values = F.transform("embedding", lambda x: x.cast("double"))
    usable = vectors.where(F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), values.alias("vector"))
    usable = usable.where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    usable = usable.withColumn("norm", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).where("norm > 0")
    return usable.withColumn("dims", F.size("vector"))


def search(
    vectors: DataFrame,
    query_every: int = 20,
    k: int = 20,
    tables: int = 2,
    projections: int = 3,
    cell: float = 1.5,
    reach: float = 1.14,
    success: float = 0.8,
    block: int = 8000,
    seed: int = 5,
) -> DataFrame:
    """The ``k`` nearest vectors of each query: the rows whose ``vec_id`` is divisible by ``query_every``."""
    valid = valid_vectors(vectors)
    common = valid.agg(F.mode("dims")).first()[0] or 0
    valid = materialize(valid.where(F.col("dims") == common), "valid-vectors")
    longest = valid.agg(F.max("norm")).first()[0] or 1.0
    copies = Window.partitionBy("vector").orderBy("vec_id")
    base = valid.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    queries = valid.where(F.col("vec_id") % query_every == 0)
    made = [Table(i, common, projections, cell, seed) for i in range(tables)]

    def hashed(probing: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points, norms = np.array(batch.column("vector").to_pylist()).reshape(-1, common), batch.column("norm").to_numpy()
                if probing:
                    lifted = np.c_[points / norms[:, None], np.zeros(len(points))]
                    buckets = [[int(b) for t in made for b in t.probes(p, reach, success)] for p in lifted]
                else:
                    scaled = points / longest
                    lifted = np.c_[scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
                    buckets = np.stack([t.bucket(np.floor(t.place(lifted) / cell)) for t in made], axis=1).tolist()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("vector"), pa.array(buckets, pa.list_(pa.int64()))], names=["vec_id", "vector", "buckets"]
                )

        return run

    types = "vec_id long, vector array<double>, buckets array<long>"
    index = base.select("vec_id", "vector", "norm").mapInArrow(hashed(False), types)
    probes = queries.select("vec_id", "vector", "norm").mapInArrow(hashed(True), types)
    index, probes = (materialize(x.withColumn("bucket", F.explode("buckets")).drop("buckets"), "buckets") for x in (index, probes))
    found = materialize(best(in_tiles(index, probes, k, block), k), "nearest")
    # Queries that found too few meet all vectors.
    full = found.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("vec_id"))
    few = materialize(queries.join(full, "vec_id", "left_anti").select("vec_id", "vector", F.lit(0).cast("long").alias("bucket")), "few-found")
    if few.isEmpty():
        return found
    whole = base.select("vec_id", "vector", F.lit(0).cast("long").alias("bucket"))
    rest = best(in_tiles(whole, few, k, block), k)
    return found.join(few, F.col("query_id") == F.col("vec_id"), "left_anti").unionByName(rest)


def best(found: DataFrame, k: int) -> DataFrame:
    """The first ``k`` of each query, once each."""
    nearest = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(nearest))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def in_tiles(index: DataFrame, queries: DataFrame, k: int, block: int) -> DataFrame:
    """The nearest ``k`` of each query within each block of each bucket."""

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("bucket").agg(F.ceil(F.count("*") / block).cast("int").alias(name))

    sizes = materialize(blocks(index, "own").join(blocks(queries, "asked"), "bucket"), "bucket-sizes")

    def dealt(rows: DataFrame, own: str, other: str, is_query: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("vec_id"), own).cast("int")
        rows = rows.join(sizes, "bucket").withColumn("mine", mine).withColumn("theirs", F.explode(F.expr(f"sequence(0, {other} - 1)")))
        pair = ("theirs", "mine") if is_query else ("mine", "theirs")
        return rows.select(F.xxhash64("bucket", *pair).alias("tile"), F.lit(is_query).alias("is_query"), "vec_id", "vector")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in by_tile(batches):
            asked = rows.column("is_query").to_numpy()
            ids = rows.column("vec_id").to_numpy()
            flat = rows.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            own, points = ids[~asked], flat[~asked]
            if not len(own) or not asked.any():
                continue
            # Some more than k, so that rounding can't choose among equal vectors; the exact scores below decide.
            some = min(len(own), 2 * k + 2)
            for start in range(0, int(asked.sum()), 500):
                names, q = ids[asked][start : start + 500], flat[asked][start : start + 500]
                rough = q @ points.T
                rough[names[:, None] == own] = -np.inf
                near = np.argpartition(-rough, some - 1, axis=1)[:, :some]
                exact = (q[:, None, :] * points[near]).sum(axis=2)
                exact[names[:, None] == own[near]] = -np.inf
                order = np.lexsort((own[near], -exact), axis=1)[:, :k]
                exact, near = np.take_along_axis(exact, order, 1), np.take_along_axis(near, order, 1)
                real = exact > -np.inf
                yield pa.RecordBatch.from_pydict(
                    {"query_id": np.repeat(names, near.shape[1])[real.ravel()], "vec_id": own[near][real], "score": exact[real]}
                )

    tiles = dealt(index, "own", "asked", False).union(dealt(queries, "asked", "own", True))
    return tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(score, FOUND)
