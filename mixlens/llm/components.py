"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlens.llm.frames import meet
from mixlens.sources.sinks import materialize


def components(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``edges`` (``a``, ``b``) but the roots, the least of their component.

    Rounds of large-star and small-star steps: each node's neighbours are tied to its least neighbour,
    until every component is a star around its least node.  The least neighbour is an aggregate that is joined
    back, so the neighbours of a star's middle need not fit in one task.
    """

    def with_least(pairs: DataFrame) -> DataFrame:
        return meet(pairs, pairs.groupBy("a").agg(F.min("b").alias("least")), "a")

    state = None
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        edges = materialize(edges, "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = with_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        small = with_least(large)
        edges = small.select("a", F.col("least").alias("b")).union(small.where("b != least").select("b", "least")).distinct()
