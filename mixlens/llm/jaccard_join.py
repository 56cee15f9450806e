"""Joining texts whose sets of word shingles overlap: Jaccard similarity of ``percent`` or more.

Texts with equal sets form a class, and one text stands for it.  The join has two steps.

*Candidates.*  Each set is known by its least hashes, its anchors.  Two sets that are similar enough
share one of 20 anchors but for a chance below 1 in 10^13.  Sets with a common anchor meet in a tile, where
sizes too far apart are skipped, and hashed bitmaps are compared: a bit that only one of two sets has
stands for an element that the other lacks, so the count of such bits bounds the overlap from above.

*Confirmation.*  Candidate pairs tie sets into clusters.  The texts of a cluster meet once more, and pairs
that pass the bitmaps are settled by intersecting the sorted hashes.  Pairs that are already tied to each other
need no look.

An anchor that more than ``common`` sets share is mostly a passage that many texts quote.  Sets use such anchors
only if over a quarter of their own are common: others have 15 rarer ones, and miss a set that is just similar
enough with a chance of about 1 in 10^7.  Groups above ``block`` sets are split, so that no task holds an
unbounded one: near copies are first tied to a few leaders, and only sets outside the largest tied part
still meet the whole group.

Null and empty texts have empty sets and are linked with nothing.  Rows without a ``doc_id`` get no component.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixlens.llm.components import components
from mixlens.llm.frames import meet, with_key
from mixlens.llm.shingles import Shingler, bitmap, mix
from mixlens.llm.tiles import by_tile
from mixlens.sources.sinks import materialize

SETS = pa.schema(
    [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("key1", pa.int64()), ("key2", pa.int64()), ("anchors", pa.list_(pa.int64())), ("bits", pa.binary())]
)
EDGES = pa.schema([("a", pa.int64()), ("b", pa.int64())])
LEADERS = 8


def describe(docs: DataFrame, anchors: int = 20) -> DataFrame:
    """The size, identity, anchors and bitmap of each document's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Shingler()
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                sets = own.sets(part.column("text").to_pylist())
                # Sums of mixed hashes don't depend on order, so equal sets have equal keys.
                keys = [np.array([mix(s + np.uint64(k)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for k in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").cast(pa.int64()),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(keys[0]),
                        pa.array(keys[1]),
                        pa.array([s[:anchors].view(np.int64) for s in sets], pa.list_(pa.int64())),
                        pa.array([bitmap(s) for s in sets], pa.binary()),
                    ],
                    schema=SETS,
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, key1 long, key2 long, anchors array<long>, bits binary")


def tie(ids: np.ndarray, sizes: np.ndarray, bits: list[bytes], percent: int, confirm: Callable[[int, int], int] | None = None) -> list[tuple[int, int]]:
    """Edges that tie similar sets to the least id of their group.

    Without ``confirm``, which gives the overlap of two sets, the bitmaps' upper bound decides.
    """
    order = np.argsort(sizes, kind="stable")
    ids, sizes = ids[order], sizes[order]
    width = min(len(b) for b in bits)
    # A wider bitmap folds to a narrower one, as its width is a multiple and the low bits of a hash choose the place.
    maps = np.stack([np.bitwise_or.reduce(np.frombuffer(bits[i], np.uint64).reshape(-1, width // 8), axis=0) for i in order.tolist()])
    last = np.searchsorted(sizes, sizes * 100 // percent, side="right")
    group = np.arange(len(ids))
    for i in range(len(ids) - 1):
        others = np.arange(i + 1, last[i])
        others = others[group[others] != group[i]]
        if not len(others):
            continue
        lacks = np.bitwise_count(maps[i] & ~maps[others]).sum(axis=1, dtype=np.int64)
        extra = np.bitwise_count(maps[others] & ~maps[i]).sum(axis=1, dtype=np.int64)
        most = np.minimum(sizes[i] - lacks, sizes[others] - extra)
        for j in others[(100 + percent) * most >= percent * (sizes[i] + sizes[others])].tolist():
            if group[i] != group[j] and (
                confirm is None or (100 + percent) * confirm(int(order[i]), int(order[j])) >= percent * int(sizes[i] + sizes[j])
            ):
                group[group == group[j]] = group[i]
    edges = []
    for g in np.unique(group[np.bincount(group, minlength=len(ids))[group] > 1]).tolist():
        members = ids[group == g]
        edges += [(int(x), int(members.min())) for x in members if x != members.min()]
    return edges


def tie_groups(rows: DataFrame, compare: Callable[[DataFrame], DataFrame], block: int, percent: int) -> DataFrame:
    """Edges between similar sets of each ``group`` of ``class_id`` and ``n_shingles``.

    ``compare`` ties the sets that share a ``tile``.  A group of up to ``block`` sets is one tile.  A larger one is
    first dealt into tiles that share a few of its sets, the leaders, which ties near copies across tiles.  After
    that, only sets outside the largest tied part still meet the whole group.  So the rows of a group of near copies
    grow in proportion to its size; they grow faster only where many of its sets are tied to no other.
    """
    sizes = rows.groupBy("group").agg(F.count("*").alias("n"))
    rows = materialize(meet(rows, sizes, "group"), "tie-groups")
    tied = compare(rows.where(F.col("n") <= block).select(F.xxhash64("group").alias("tile"), "class_id"))
    large = rows.where(F.col("n") > block)
    if large.isEmpty():
        return tied
    # One group is enough to find near copies, so each set takes part in the group with the least name.
    once = large.groupBy("class_id").agg(F.min("group").alias("group"))
    once = materialize(meet(once, once.groupBy("group").agg(F.count("*").alias("n")), "group"), "large-groups")
    tiles, place = F.ceil(F.col("n") / block).cast("int"), F.pmod(F.xxhash64("class_id", F.lit(1)), "n")
    dealt = F.when(place < LEADERS, F.sequence(F.lit(0), tiles - 1)).otherwise(F.array(F.pmod(place, tiles).cast("int")))
    near = materialize(compare(once.withColumn("k", F.explode(dealt)).select(F.xxhash64("group", "k").alias("tile"), "class_id")), "leader-edges")
    part = F.coalesce("root", "class_id").alias("part")
    large = materialize(meet(large, components(near), F.col("class_id") == F.col("node"), "left").select("group", "class_id", "n_shingles", part), "tied-parts")
    mixed = large.groupBy("group").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least != most").select("group")
    # Near sizes lie in one band or in neighbours.
    band = F.floor(F.log("n_shingles") / math.log(100 / percent))
    banded = meet(large, mixed, "group", "left_semi").withColumn("band", F.explode(F.array(band, band + 1)))
    parts = banded.groupBy("group", "band", "part").agg(F.count("*").alias("n"))
    summary = parts.groupBy("group", "band").agg(F.sum("n").alias("n_all"), F.max(F.struct("n", "part")).alias("largest"))
    summary = summary.where("largest.n < n_all").select(
        "group", "band", F.col("largest.part").alias("main"), F.ceil(F.col("n_all") / block).cast("int").alias("wide"),
        F.ceil((F.col("n_all") - F.col("largest.n")) / block).cast("int").alias("long"),
    )
    rest = materialize(meet(banded, summary, ["group", "band"]), "untied-sets")
    name = F.xxhash64("class_id", F.lit(2))
    whole = rest.select("group", "band", "class_id", F.pmod(name, "wide").alias("i"), F.explode(F.expr("sequence(0L, long - 1L)")).alias("j"))
    apart = rest.where("part != main").select("group", "band", "class_id", F.explode(F.expr("sequence(0L, wide - 1L)")).alias("i"), F.pmod(name, "long").alias("j"))
    met = whole.union(apart).select(F.xxhash64("group", "band", "i", "j").alias("tile"), "class_id").distinct()
    return tied.union(near).union(compare(met))


def candidates(sets: DataFrame, bitmaps: DataFrame, percent: int, common: int, block: int) -> DataFrame:
    """Edges between sets whose bitmaps allow the similarity.

    The bitmaps are most of a set's bytes, so they stay in a table of their own until sets meet.
    """
    anchored = sets.select("class_id", "n_shingles", F.size("anchors").alias("n_anchors"), F.explode("anchors").alias("anchor"))
    shared = anchored.groupBy("anchor").agg(F.count("*").alias("n_sets")).where("n_sets > 1")
    meeting = materialize(meet(anchored, shared, "anchor"), "shared-anchors")
    quoting = (
        meeting.where(F.col("n_sets") > common)
        .groupBy("class_id", "n_anchors")
        .agg(F.count("*").alias("n_common"))
        .where("4 * n_common > n_anchors")
        .select("class_id")
    )
    # Near copies share most anchors: groups with the same members are compared once.
    rare = (
        meeting.where(F.col("n_sets") <= common)
        .groupBy("anchor")
        .agg(F.sort_array(F.collect_set("class_id")).alias("members"))
        .groupBy(F.xxhash64("members").alias("tile"))
        .agg(F.first("members").alias("members"))
        .select("tile", F.explode("members").alias("class_id"))
    )
    frequent = meet(meeting.where(F.col("n_sets") > common), quoting, "class_id", "left_semi").select(F.col("anchor").alias("group"), "class_id", "n_shingles")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int]] = []
        for rows in by_tile(batches):
            if rows.num_rows > 1:
                found += tie(rows.column("class_id").to_numpy(), rows.column("n_shingles").to_numpy(), rows.column("bits").to_pylist(), percent)
            if len(found) > 50_000:
                yield edge_batch(found)
                found = []
        yield edge_batch(found)

    maps = bitmaps.where("n_shingles > 0").select(F.col("doc_id").alias("class_id"), "n_shingles", "bits")

    def compare(tiles: DataFrame) -> DataFrame:
        return meet(tiles, maps, "class_id").repartition("tile").sortWithinPartitions("tile").mapInArrow(run, "a long, b long")

    return compare(rare).union(tie_groups(frequent, compare, block, percent))


def edge_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*set(edges), strict=True) if edges else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], schema=EDGES)


def confirmed(docs: DataFrame, clusters: DataFrame, percent: int, block: int) -> DataFrame:
    """Edges between sets of a cluster whose exact overlap reaches the similarity."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Shingler()
        for rows in by_tile(batches):
            sets = own.sets(rows.column("text").to_pylist())
            overlap = lambda i, j: len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            yield edge_batch(tie(rows.column("class_id").to_numpy(), np.array([len(s) for s in sets]), [bitmap(s) for s in sets], percent, overlap))

    # Few texts are in clusters, so only these are dealt out again for each comparison.
    texts = materialize(meet(docs.select(F.col("doc_id").alias("class_id"), "text"), clusters, "class_id", "left_semi"), "cluster-texts")

    def compare(tiles: DataFrame) -> DataFrame:
        return meet(texts, tiles, "class_id").repartition("tile").sortWithinPartitions("tile").mapInArrow(settle, "a long, b long")

    return tie_groups(clusters.withColumnRenamed("cluster", "group"), compare, block, percent)


def similar_groups(docs: DataFrame, percent: int = 80, common: int = 1000, block: int = 2000) -> DataFrame:
    """Each document with the size of its set and ``component_id``, the least id that links lead to."""
    rows = materialize(describe(docs), "shingle-sets")
    key = ["n_shingles", "key1", "key2"]
    classes = rows.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies")).where("class_id is not null")
    copies = materialize(classes.where("copies > 1").drop("copies"), "equal-sets")
    member = meet(rows, copies, key, "left").withColumn("class_id", class_of(F.col("class_id")))
    members = materialize(member.select("doc_id", "n_shingles", "class_id"), "set-classes")
    first = member.where("n_shingles > 0 and doc_id = class_id").select("class_id", "n_shingles", "anchors").dropDuplicates(["class_id"])
    sets = materialize(first, "distinct-sets")
    clusters = components(candidates(sets, rows, percent, common, block))
    roots = clusters.select(F.col("root").alias("class_id"), F.col("root").alias("cluster")).distinct()
    clusters = clusters.select(F.col("node").alias("class_id"), F.col("root").alias("cluster")).union(roots)
    clusters = materialize(meet(clusters, sets.select("class_id", "n_shingles"), "class_id"), "candidate-clusters")
    groups = components(confirmed(docs, clusters, percent, block))
    return meet(members, groups, F.col("class_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "class_id").alias("component_id"), "class_id"
    )


def class_of(found: Column) -> Column:
    """A document without copies is a class of its own."""
    return F.when(F.col("doc_id").isNotNull(), F.coalesce(found, "doc_id"))


def one_of_each(docs: DataFrame, **settings) -> DataFrame:
    """The documents without those that are linked to one with a smaller id; repeated ids are kept once."""
    groups = materialize(similar_groups(docs, **settings), "similar-groups")
    rejected = groups.where("component_id != doc_id").select(F.xxhash64("doc_id").alias("row_key"))
    kept = meet(with_key(docs, "doc_id"), rejected, "row_key", "left_anti").select("doc.*")
    if groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept
    return kept.where("doc_id is null").union(kept.where("doc_id is not null").dropDuplicates(["doc_id"]))
