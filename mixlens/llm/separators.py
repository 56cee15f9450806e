"""Token counts of documents in flat files of ids that have no index.

Files hold little-endian ids back to back; an end id closes each document.  They are read in blocks.
A block is searched for end ids at once, and gives the lengths of the documents that lie in it whole,
the ids before its first end id and those after its last.  A prefix scan over the blocks of a file
then joins what a document left in earlier blocks to the block where it ends.  Only the short block
rows are shuffled, and a document may span any number of blocks.

Ids after a file's last end id are an unclosed document (``closed`` is false).  Empty files hold none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixlens.llm.files import open_file, spread
from mixlens.sources.sinks import materialize


def scan_block(ids: np.ndarray, end_id: int) -> tuple[np.ndarray, int]:
    """The lengths up to each end id, which is counted in, and the number of ids after the last."""
    ends = np.flatnonzero(ids == end_id) + 1
    return np.diff(ends, prepend=0), len(ids) - (int(ends[-1]) if len(ends) else 0)


def count_tokens(files: DataFrame, end_id: int, id_bytes: int = 2, block_bytes: int = 16 << 20) -> DataFrame:
    """One row per document of ``files`` (``path``, ``bytes``): its number in the file, place and token count."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                with open_file(path) as file:
                    file.seek(start)
                    data = file.read(block_bytes)
                lengths, tail = scan_block(np.frombuffer(data, f"<u{id_bytes}", len(data) // id_bytes), end_id)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([path]),
                        pa.array([start // id_bytes], pa.int64()),
                        pa.array([len(lengths)], pa.int64()),
                        pa.array([tail], pa.int64()),
                        pa.array([lengths], pa.list_(pa.int64())),
                    ],
                    names=["path", "start", "ends", "tail", "lengths"],
                )

    starts = F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(block_bytes // id_bytes * id_bytes)))
    ranges = spread(files.where("bytes > 0").select("path", starts.alias("first_byte")))
    blocks = materialize(ranges.mapInArrow(scan, "path string, start long, ends long, tail long, lengths array<long>"), "token-blocks")
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    # What is open at a block's begin: all tails since the last block that holds an end id, its own included.
    running = F.sum("tail").over(earlier)
    summary = blocks.select("path", "start", "ends", "tail")
    scanned = (
        summary.withColumn("tails", F.coalesce(running, F.lit(0)))
        .withColumn("at_end", F.last(F.when(F.col("ends") > 0, F.col("tails")), ignorenulls=True).over(earlier))
        .withColumn("documents_before", F.coalesce(F.sum("ends").over(earlier), F.lit(0)))
        .select("path", "start", "documents_before", (F.col("tails") - F.coalesce("at_end", F.lit(0))).alias("carried"))
    )
    closed = (
        blocks.join(scanned, ["path", "start"])
        .select("path", "start", "carried", "documents_before", "lengths", F.posexplode("lengths").alias("k", "length"))
        .select(
            "path",
            (F.col("documents_before") + F.col("k")).alias("document"),
            (F.col("length") + F.when(F.col("k") == 0, F.col("carried")).otherwise(0)).alias("n_tokens"),
            F.lit(True).alias("closed"),
        )
    )
    last = Window.partitionBy("path").orderBy(F.col("start").desc())
    unclosed = (
        summary.join(scanned, ["path", "start"])
        .withColumn("from_end", F.row_number().over(last))
        .where("from_end = 1")
        .select(
            "path",
            (F.col("documents_before") + F.col("ends")).alias("document"),
            (F.col("tail") + F.when(F.col("ends") == 0, F.col("carried")).otherwise(0)).alias("n_tokens"),
            F.lit(False).alias("closed"),
        )
        .where("n_tokens > 0")
    )
    return closed.unionByName(unclosed)
