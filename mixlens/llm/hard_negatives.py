"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

An anchor's *positives* are the rows of its own label with the largest inner products.  The *negatives* of a positive
are the first rows of other labels whose score lies between ``low`` percent of the positive's score and the score itself.

Both are searches for inner products above a threshold.  Vectors lie in buckets of similar length, and a bucket keeps
the sorted values of every coordinate.  From the threshold and the bucket's greatest length follows how far a vector's
direction may be from the anchor's, and so the range in which its value of any coordinate must lie.  The rows that are in
range for the anchor's largest coordinates, the focus, are scored exactly.  A whole bucket is skipped when even its longest
vector is too short.  The more evenly the vectors are spread, the fewer rows the ranges exclude.

Scores are exact integers, as the vectors hold whole numbers.  Rows with a null label or id, a null vector, or a null in it
take no part, nor do vectors of another length than most.  A repeated row is one more candidate.  An anchor without
positives, or a positive without negatives, has no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixlens.llm.tiles import by_tile
from mixlens.sources.sinks import materialize

SLACK = 1e-9  # for rounding in the angles


class Bucket:
    """Vectors of similar length, with the order of each coordinate's values in unit vectors."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        norms = np.sqrt((vectors**2).sum(axis=1))
        self.longest = float(norms.max())
        directions = vectors / np.maximum(norms, 1e-300)[:, None]
        self.order = np.argsort(directions, axis=0)
        self.sorted = np.take_along_axis(directions, self.order, axis=0)

    def above(self, anchor: np.ndarray, threshold: float, focus: int) -> np.ndarray:
        """Rows that may reach the threshold: all that do, and some that do not."""
        length = float(np.sqrt((anchor**2).sum()))
        if threshold <= 0:
            return np.arange(len(self.ids))
        if threshold > length * self.longest * (1 + SLACK):
            return np.empty(0, np.int64)
        angle = math.acos(min(1.0, threshold / (length * self.longest)))
        direction = anchor / length
        in_range = np.zeros(len(self.ids), np.int8)
        chosen = np.argsort(-np.abs(direction))[:focus]
        for k in chosen.tolist():
            own = math.acos(max(-1.0, min(1.0, float(direction[k]))))
            low, high = math.cos(min(math.pi, own + angle)) - SLACK, math.cos(max(0.0, own - angle)) + SLACK
            first, last = np.searchsorted(self.sorted[:, k], [low, high], side="left")
            in_range[self.order[first:last, k]] += 1
        return np.flatnonzero(in_range == len(chosen))

    def scores(self, anchor: np.ndarray, threshold: float, focus: int) -> tuple[np.ndarray, np.ndarray]:
        rows = self.above(anchor, threshold, focus)
        return rows, self.vectors[rows] @ anchor  # whole numbers far below 2**53 are exact

    def positives(self, anchor_id: int, label: int, anchor: np.ndarray, k: int, focus: int, sample: int = 200) -> list[tuple[int, int]]:
        """The first ``k`` rows of the anchor's label; the ``k``-th best of a few rows is the threshold for the rest."""
        own = np.flatnonzero((self.labels == label) & (self.ids != anchor_id))
        if not len(own):
            return []
        seen = np.sort(self.vectors[own[:sample]] @ anchor)
        rows, scores = self.scores(anchor, float(seen[-k]) if len(seen) >= k else -math.inf, focus)
        keep = (self.labels[rows] == label) & (self.ids[rows] != anchor_id)
        return self.first(rows[keep], scores[keep], k)

    def first(self, rows: np.ndarray, scores: np.ndarray, k: int) -> list[tuple[int, int]]:
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return list(zip(self.ids[rows[best]].tolist(), scores[best].astype(np.int64).tolist(), strict=True))

    def negatives(self, label: int, anchor: np.ndarray, positives: list[dict], k: int, low: int, focus: int) -> list[tuple[dict, int, int]]:
        """The first ``k`` rows of other labels for each positive, from one search for all of them."""
        rows, scores = self.scores(anchor, min(low * p["score"] / 100 for p in positives), focus)
        other = self.labels[rows] != label
        rows, scores = rows[other], scores[other]
        found = []
        for positive in positives:
            near = (100 * scores >= low * positive["score"]) & (scores <= positive["score"])
            found += [(positive, *hit) for hit in self.first(rows[near], scores[near], k)]
        return found


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, for the rows that take part."""
    rows = vectors.where("vec_id is not null and label is not null").select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"))
    rows = rows.where(F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    return rows.withColumn("dims", F.size("vector"))


def mine(vectors: DataFrame, anchor_every: int = 100, n_positives: int = 5, n_negatives: int = 5, low: int = 80, block: int = 8000, focus: int = 4) -> DataFrame:
    """Negatives of each positive of the anchors, which are the rows whose ``vec_id`` is divisible by ``anchor_every``.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, an array of whole numbers.
    """
    rows = usable(vectors)
    dims = rows.agg(F.mode("dims")).first()[0] or 0
    norm = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x)
    rows = materialize(rows.where(F.col("dims") == dims).drop("dims").withColumn("norm", norm), "usable-vectors")
    # Ranges of length, each in a partition of its own.
    dealt = rows.repartitionByRange(max(1, math.ceil(rows.count() / block)), "norm", F.xxhash64("vec_id")).withColumn("bucket", F.spark_partition_id())
    dealt = materialize(dealt.select("bucket", "vec_id", "label", "vector"), "length-buckets")
    buckets = (dealt.agg(F.max("bucket")).first()[0] or 0) + 1
    anchors = dealt.where(F.col("vec_id") % anchor_every == 0).select("vec_id", "label", "vector")
    groups = max(1, math.ceil(anchors.count() / block))

    def against_all(asked: DataFrame, search, schema: str) -> DataFrame:
        """Each block of anchors meets each bucket in a tile."""
        names = dealt.columns + ["positives"]
        part = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")
        queries = asked.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))).withColumn("part", part)
        none = F.lit(None).cast("array<struct<vec_id:bigint,score:bigint>>")
        base = dealt.withColumn("positives", none).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
        tiles = base.select(*names, "part", F.lit(False).alias("is_anchor")).union(queries.select(*names, "part", F.lit(True).alias("is_anchor")))
        tiles = tiles.withColumn("tile", F.col("bucket") * F.lit(groups).cast("long") + F.col("part")).drop("bucket", "part")

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in by_tile(batches):
                is_anchor = table.column("is_anchor").to_numpy()
                ids, labels = table.column("vec_id").to_numpy(), table.column("label").to_numpy()
                values = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1).astype(np.float64)
                if is_anchor.all() or not is_anchor.any():
                    continue
                bucket = Bucket(ids[~is_anchor], labels[~is_anchor], values[~is_anchor])
                asked_rows = np.flatnonzero(is_anchor)
                positives = table.column("positives").take(pa.array(asked_rows)).to_pylist()
                found = [hit for i, own in zip(asked_rows.tolist(), positives, strict=True) for hit in search(bucket, int(ids[i]), int(labels[i]), values[i], own)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*found, strict=True)], names=schema.replace(" long", "").split(", "))

        return tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(run, schema)

    def best(found: DataFrame, k: int, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def find_positives(bucket: Bucket, anchor: int, label: int, vector: np.ndarray, own: None) -> list[tuple]:
        return [(anchor, *hit) for hit in bucket.positives(anchor, label, vector, n_positives, focus)]

    def find_negatives(bucket: Bucket, anchor: int, label: int, vector: np.ndarray, own: list[dict]) -> list[tuple]:
        return [(anchor, p["vec_id"], p["score"], *hit) for p, *hit in bucket.negatives(label, vector, own, n_negatives, low, focus)]

    asked = anchors.withColumn("positives", F.lit(None).cast("array<struct<vec_id:bigint,score:bigint>>"))
    positives = best(against_all(asked, find_positives, "anchor_id long, vec_id long, score long"), n_positives, "anchor_id")
    positives = positives.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    positives = materialize(anchors.join(positives, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "positives")
    negatives = against_all(positives, find_negatives, "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    return best(negatives, n_negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
