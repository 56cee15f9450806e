"""Mixing sources to target weights with a hypergeometric splitting tree.

Sizes are words.  Each source has a weight; the targets share the size of the whole corpus by
weight, and none is above ``max_repeats`` times its source's size.  A source's documents lie in
blocks of about ``block_words`` words.  A source's *quota* is the number of block draws that reach
its target: every block as often as the target holds the source as a whole, and the first blocks
of a random permutation once more.  One document of each source is cut, so that the target is met
exactly.

A binary tree deals the quotas out to output shards: at each node the left half draws its blocks
without replacement from the node's quotas.  The draws depend on the seed and the node only, so
each task works out the path to its own shard.  The list of sources is a setting with one short
row per source, and goes through the driver; documents and blocks do not.

Null texts have no words.  A null source is a source of its own, ordered last.  Repeated rows are
drawn alike.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixlens.llm.frames import count_words, with_key, words
from mixlens.sources.sinks import materialize

USED = ("doc_id", "text", "source")


def one_two_three(position: int) -> float:
    """Weights 1, 2, 3, 1, 2, 3, ... for sources in order."""
    return 1.0 + position % 3


def share_out(sizes: list[int], weights: list[float], max_repeats: float) -> list[float]:
    """Targets that sum to all sizes by weight; what exceeds a source's limit goes to the others."""
    limits = [float(max_repeats * size) for size in sizes]
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        unit = left / sum(weights[i] for i in free)
        above = {i for i in free if unit * weights[i] > limits[i]}
        for i in above or free:
            targets[i] = limits[i] if above else unit * weights[i]
        if not above:
            break
        left -= sum(limits[i] for i in above)
        free -= above
    return targets


def split_quotas(quotas: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """For each source, how many draws come before ``shard`` and how many it gets."""
    first, last, before, left = 0, shards, np.zeros_like(quotas), quotas.copy()
    while last - first > 1:
        middle = (first + last) // 2
        draws = int(left.sum()) * (middle - first) // (last - first)
        rng = np.random.default_rng([seed, first, last])
        taken = np.zeros_like(left)
        rest, open_draws = int(left.sum()), draws
        for i, n in enumerate(left.tolist()):  # the multivariate draw, one source after the other
            rest -= n
            taken[i] = rng.hypergeometric(n, rest, open_draws) if n and open_draws and rest else min(n, open_draws)
            open_draws -= int(taken[i])
        if shard < middle:
            left, last = taken, middle
        else:
            before, left, first = before + taken, left - taken, middle
    return before, left


def plan_mix(
    docs: DataFrame,
    weight: Callable[[int], float] = one_two_three,
    max_repeats: int = 3,
    block_words: int = 100_000,
    shard_blocks: int = 200,
    seed: int = 7,
) -> DataFrame:
    """One row per document row, with its ``draws``: the shard and the number of words of each copy."""
    spark = docs.sparkSession
    rows = materialize(
        with_key(docs.select(*USED), *USED).select(
            "row_key", "doc.doc_id", "doc.source", count_words(F.col("doc.text")).alias("size")
        ),
        "document-sizes",
    )
    found = {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(found, key=lambda name: (name is None, name or ""))
    sizes = [found[name] for name in names]
    targets = share_out(sizes, [weight(i) for i in range(len(names))], max_repeats)
    settings = []
    for i, (name, size, target) in enumerate(zip(names, sizes, targets, strict=True)):
        passes = min(round(target) // size, max_repeats) if size else 0
        settings.append((name, i, size, target, passes, round(target) - passes * size, max(1, math.ceil(size / block_words))))
    sources = spark.createDataFrame(
        settings, "source string, source_no int, source_size long, target double, passes int, rest long, n_blocks long"
    )
    keyed = (
        rows.join(F.broadcast(sources.withColumnRenamed("source", "name")), F.col("source").eqNullSafe(F.col("name")))
        .drop("name")
        .withColumn("block", F.pmod(F.xxhash64("row_key", F.lit(seed)), "n_blocks"))
    )
    in_source = Window.partitionBy("source_no").orderBy(F.xxhash64("source_no", "block", F.lit(seed + 1)), "block")
    blocks = materialize(
        keyed.groupBy("source_no", "block", "passes", "rest", "n_blocks")
        .agg(F.sum("size").alias("block_size"))
        .withColumn("place", F.row_number().over(in_source) - 1)
        .withColumn("block_start", F.sum("block_size").over(in_source) - F.col("block_size"))
        .withColumn("copies", F.col("passes") + (F.col("block_start") < F.col("rest")).cast("int")),
        "mix-blocks",
    )
    count = {r["source_no"]: r["n"] for r in blocks.groupBy("source_no").agg(F.sum("copies").alias("n")).collect()}
    quotas = np.array([count.get(i, 0) for i in range(len(names))], dtype=np.int64)
    shards = max(1, math.ceil(int(quotas.sum()) / shard_blocks))

    def leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                before, own = split_quotas(quotas, shards, int(shard), seed)
                yield pd.DataFrame({"source_no": np.arange(len(own)), "shard": shard, "first": before, "n": own})

    dealt = (
        spark.range(shards)
        .mapInPandas(leaves, "source_no int, shard long, first long, n long")
        .where("n > 0")
        .select("source_no", "shard", F.explode(F.expr("sequence(first, first + n - 1)")).alias("draw"))
    )
    # Draws of a source are numbered pass by pass, in the order of the permutation.
    passes = blocks.select(
        "source_no", "block", "block_start", "copies", "n_blocks", "place", F.explode(F.expr("sequence(0, copies)")).alias("copy")
    ).where("copy < copies")
    n_filled = Window.partitionBy("source_no", "copy").orderBy("place")
    numbered = passes.withColumn("order", F.row_number().over(n_filled) - 1)
    filled = blocks.groupBy("source_no").agg(F.count("*").alias("filled"))
    numbered = numbered.join(filled, "source_no").withColumn("draw", F.col("copy") * F.col("filled") + F.col("order"))
    drawn = (
        numbered.join(dealt, ["source_no", "draw"])
        .groupBy("source_no", "block", "block_start")
        .agg(F.sort_array(F.collect_list(F.struct("copy", "shard"))).alias("copies"))
    )
    in_block = (
        Window.partitionBy("source_no", "block")
        .orderBy(F.xxhash64("row_key", F.lit(seed + 2)))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    start = F.col("block_start") + F.col("start")
    extra = F.greatest(F.lit(0), F.least("size", F.col("rest") - start))
    return (
        keyed.withColumn("start", F.coalesce(F.sum("size").over(in_block), F.lit(0)))
        .join(drawn, ["source_no", "block"], "left")
        .select(
            "row_key",
            "doc_id",
            "size",
            "source_size",
            "target",
            F.filter(
                F.transform(
                    F.coalesce("copies", F.array().cast("array<struct<copy:int,shard:bigint>>")),
                    lambda c: F.struct(
                        c.shard.alias("shard"), F.when(c.copy < F.col("passes"), F.col("size")).otherwise(extra).alias("words")
                    ),
                ),
                lambda c: c.words > 0,
            ).alias("draws"),
        )
    )


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: a row for each copy taken, shard by shard, in random order within a shard.

    The document that is cut to meet its source's target keeps its first words, with single spaces.
    """
    plan = materialize(plan_mix(docs, **settings).where(F.size("draws") > 0), "mix-plan")
    copies = plan.dropDuplicates(["row_key"]).select("row_key", "size", F.posexplode("draws").alias("copy", "draw"))
    text = F.when(F.col("draw.words") == F.col("size"), F.col("doc.text")).otherwise(
        F.array_join(F.slice(words(F.col("doc.text")), F.lit(1), F.col("draw.words").cast("int")), " ")
    )
    new = {"text": text.alias("text"), "n_chars": F.length(text).cast("long").alias("n_chars")}
    return (
        with_key(docs, *USED)
        .join(copies, "row_key")
        .repartition("draw.shard")
        .sortWithinPartitions("draw.shard", F.xxhash64("row_key", "copy"))
        .select(*[new.get(c, F.col(f"doc.`{c}`")) for c in docs.columns])
    )
