"""Packing documents into training windows that keep target proportions of their sources.

Each source is a queue of documents.  Windows are filled by deficit round robin: in turn, each
source is credited with its share of a window and gives tokens up to its credit.  What it could not
give, or gave beyond its share, is carried into later windows.  A queue that runs dry leaves its
share to the others.

The queues are cut into shards of about ``shard_tokens`` tokens at equal fractions of every queue, and
each shard starts with the credit that the shards before it left.  So windows in all shards hold the
target proportions, and no task holds more than a shard.  The last window of a shard is cut into
sequences whose lengths are powers of two, which need no padding.

A null text is an empty document: its end id alone.  Null sources form one queue.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixlens.llm.tokens import checksum, coder, encoded
from mixlens.sources.sinks import materialize

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string"


def tokenise(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Each document's ids, and how many tokens of its source come before it in its part."""
    schema = pa.schema(
        [("part", pa.int32()), ("doc_id", pa.int64()), ("source", pa.string()), ("before", pa.int64()), ("n", pa.int64()), ("ids", pa.binary())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen, width = TaskContext.get().partitionId(), {}, coder(tokenizer, end_id).dtype.itemsize
        for rows, ids in encoded(batches, tokenizer, end_id):
            sources, n, before = rows.column("source").to_pylist(), [len(x) // width for x in ids], []
            for source, count in zip(sources, n, strict=True):
                before.append(seen.get(source, 0))
                seen[source] = before[-1] + count
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part] * len(n), pa.int32()),
                    rows.column("doc_id").cast(pa.int64()),
                    pa.array(sources, pa.string()),
                    pa.array(before, pa.int64()),
                    pa.array(n, pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                schema=schema,
            )

    return docs.select("doc_id", "text", "source").mapInArrow(run, "part int, doc_id long, source string, before long, n long, ids binary")


class Windows:
    """Places pieces one after the other; a window that is not filled is cut into powers of two."""

    def __init__(self, length: int):
        self.length, self.pieces, self.window, self.used = length, [], 0, 0

    def add(self, doc: int, start: int, length: int) -> None:
        self.pieces.append((doc, start, length, self.window, self.used))
        self.used += length
        if self.used == self.length:
            self.window, self.used = self.window + 1, 0

    def close(self) -> list[tuple[int, int, int, int, int]]:
        """The pieces as (document, start, length, sequence, offset)."""
        tail = [p for p in self.pieces if p[3] == self.window] if self.used else []
        done, sequence, room, offset = self.pieces[: len(self.pieces) - len(tail)], self.window, 0, 0
        left = self.used
        for doc, start, length, _, _ in tail:
            while length:
                if room == offset:
                    room, offset = 1 << (left.bit_length() - 1), 0
                take = min(length, room - offset)
                done.append((doc, start, take, sequence, offset))
                start, length, offset, left = start + take, length - take, offset + take, left - take
                if offset == room:
                    sequence, room, offset = sequence + 1, 0, 0
        return done


def round_robin(
    lengths: np.ndarray, queues: list[np.ndarray], shares: list[float], credit: list[float], window: int, min_piece: int
) -> list[tuple[int, int, int, int, int]]:
    """Serve the queues of document numbers in turn until all are empty.

    A source waits until it can give ``min_piece`` tokens or the rest of a document, so documents
    are not cut into crumbs.
    """
    out, heads, starts = Windows(window), [0] * len(queues), [0] * len(queues)
    active = [i for i, q in enumerate(queues) if len(q)]
    while active:
        unit = window / sum(shares[i] for i in active)
        # Credit that no source can use yet is given in one step, so that rare sources cost no idle rounds.
        needs = [(min(min_piece, int(lengths[queues[i][heads[i]]]) - starts[i]) - credit[i]) / (unit * shares[i]) for i in active]
        rounds = max(1.0, min(needs))
        for i in active:
            credit[i] += rounds * unit * shares[i]
            while heads[i] < len(queues[i]):
                doc = int(queues[i][heads[i]])
                rest = int(lengths[doc]) - starts[i]
                if credit[i] < min(min_piece, rest):
                    break
                take = min(rest, int(credit[i]), window - out.used)
                out.add(doc, starts[i], take)
                credit[i] -= take
                starts[i] += take
                if take == rest:
                    heads[i], starts[i] = heads[i] + 1, 0
        active = [i for i in active if heads[i] < len(queues[i])]
    return out.close()


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 2,
    window: int = 4096,
    targets: dict[str | None, float] | None = None,
    min_piece: int = 256,
    shard_tokens: int = 8_000_000,
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence and the checksum of its ids.

    ``targets`` gives sources their shares of every window; by default it is their share of all tokens,
    so that all queues last to the end.
    """
    tokens = materialize(tokenise(docs, tokenizer, end_id), "tokens")
    earlier = Window.partitionBy("source").orderBy("part")
    parts = tokens.groupBy("source", "part").agg(F.sum("n").alias("tokens"))
    queues = parts.select(
        F.col("source").alias("queue"),
        F.col("part").alias("queue_part"),
        (F.sum("tokens").over(earlier) - F.col("tokens")).alias("part_start"),
        F.sum("tokens").over(Window.partitionBy("source")).alias("queue_tokens"),
    )
    queues = materialize(queues, "queues")
    total = parts.agg(F.sum("tokens")).first()[0] or 0
    shards = max(1, round(total / shard_tokens))
    width = coder(tokenizer, end_id).dtype.itemsize
    place = F.col("part_start") + F.col("before")
    dealt = tokens.join(queues, F.col("source").eqNullSafe(F.col("queue")) & (F.col("part") == F.col("queue_part"))).select(
        F.floor(place * shards / F.col("queue_tokens")).cast("long").alias("shard"), "doc_id", "source", "n", "ids", place.alias("place"), "queue_tokens"
    )

    def fill(table: pa.Table) -> pa.Table:
        rows = table.select(["shard", "doc_id", "source", "n", "place", "queue_tokens"]).to_pandas()
        shard, lengths = int(rows["shard"].iloc[0]), rows["n"].to_numpy()
        order = rows.sort_values(["place"], kind="stable")
        groups = [(k, g.index.to_numpy()) for k, g in order.groupby("source", dropna=False, sort=True)]
        names = [None if k != k else k for k, _ in groups]
        firsts = [g[0] for _, g in groups]
        sizes = [int(rows["queue_tokens"].iloc[i]) for i in firsts]
        shares = [s / total if targets is None else max(targets.get(k, 0.0), 1e-9) for s, k in zip(sizes, names, strict=True)]
        credit = [shard * s / shards - int(rows["place"].iloc[i]) for s, i in zip(sizes, firsts, strict=True)]
        pieces = round_robin(lengths, [g for _, g in groups], shares, credit, window, min_piece)
        doc, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*pieces, strict=True))
        ids, dtype = table.column("ids").to_pylist(), f"<u{width}"
        crc = [checksum(np.frombuffer(ids[d], dtype, n, s * width)) for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist(), strict=True)]
        return pa.table(
            {
                "doc_id": table.column("doc_id").take(pa.array(doc)),
                "start": start,
                "length": length,
                "ids_crc32": pa.array(crc, pa.int64()),
                "doc_tokens": lengths[doc],
                "sequence_id": (shard << 32) + sequence,
                "offset": offset,
                "source": table.column("source").take(pa.array(doc)),
            }
        )

    return dealt.groupBy("shard").applyInArrow(fill, PIECES)
