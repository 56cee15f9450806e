"""Token-id files in canonical, length-limited Huffman code.

The code is made from the counts of all ids in the corpus.  A file holds, after a JSON head line: the
documents' ids and lengths, the bit offset of every block of ids, and the code.  Blocks can be decoded on
their own from their offsets; the reader decodes all blocks of a file side by side, one id of each per
step, by looking the next ``MAX_BITS`` bits up in a table.

Documents lie in ascending order of ``doc_id``, null ids first, and a null text is an empty document.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixlens.llm.files import create, new_folder, open_file, spread
from mixlens.llm.tokens import checksum, coder, encoded
from mixlens.sources.sinks import materialize

MAX_BITS = 20
BLOCK = 1024
SLICE = 128 * BLOCK  # ids that are encoded at once


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits by package-merge; unused ids get 0."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.int64)
    levels, packages = [], np.empty(0, np.int64)
    for _ in range(limit):
        both = np.concatenate([leaves, packages])
        order = np.argsort(both, kind="stable")
        levels.append(order < len(leaves))
        merged = both[order]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        n = int(is_leaf[:take].sum())
        lengths[used[:n]] += 1
        take = 2 * (take - n)
    return lengths


def canonical(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code of each id, and the ids in order of their codes."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    steps = np.uint64(1) << (MAX_BITS - lengths[order].astype(np.uint64))
    starts = np.cumsum(steps) - steps
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = starts >> (MAX_BITS - lengths[order].astype(np.uint64))
    return codes, order


def encode(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids as a string of bits, and the bit offset of every block.

    The ids are encoded ``SLICE`` at a time, and each slice begins with a new byte.
    """
    parts, offsets, size = [], [], 0
    for start in range(0, len(ids), SLICE):
        bits, places = encode_slice(ids[start : start + SLICE], codes, lengths)
        parts.append(bits)
        offsets.append(places + 8 * size)
        size += len(bits)
    # The reader looks some bytes ahead.
    return b"".join([*parts, bytes(8)]), np.concatenate([np.empty(0, np.int64), *offsets])


def encode_slice(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    bits = lengths[ids].astype(np.int64)
    ends = np.cumsum(bits)
    starts = ends - bits
    n_bits = int(ends[-1])
    words = np.zeros(n_bits // 64 + 2, np.uint64)
    code, word, free = codes[ids], starts >> 6, 64 - (starts & 63) - bits
    # An id that crosses a word's end leaves its low bits to the next word.
    whole = np.where(free >= 0, code << np.maximum(free, 0).astype(np.uint64), code >> np.maximum(-free, 0).astype(np.uint64))
    first = np.flatnonzero(np.diff(word, prepend=-1))
    words[word[first]] = np.bitwise_or.reduceat(whole, first)
    over = np.flatnonzero(free < 0)
    words[word[over] + 1] |= code[over] << (64 + free[over]).astype(np.uint64)
    return words.astype(">u8").tobytes()[: (n_bits + 7) // 8], starts[::BLOCK]


def decode(data: bytes, offsets: np.ndarray, total: int, lengths: np.ndarray) -> np.ndarray:
    """``total`` ids from the blocks that begin at the bit ``offsets``."""
    _, order = canonical(lengths)
    repeats = 1 << (MAX_BITS - lengths[order].astype(np.int64))
    table = np.repeat(order.astype(np.uint32) << np.uint32(5) | lengths[order], repeats)
    table = np.concatenate([table, np.zeros((1 << MAX_BITS) - len(table), np.uint32)])
    window = np.ndarray(len(data) - 3, ">u4", data, strides=(1,))
    out, place = np.zeros((BLOCK, len(offsets)), np.uint32), offsets.astype(np.int64)
    last = total - (len(offsets) - 1) * BLOCK
    for step in range(min(BLOCK, total)):
        if step == last:  # the last block is shorter than the others
            place = place[:-1]
        bits = window[place >> 3].astype(np.uint32) << (place & 7).astype(np.uint32)
        found = table[bits >> np.uint32(32 - MAX_BITS)]
        out[step, : len(place)] = found >> np.uint32(5)
        place = place + (found & np.uint32(31))
    return out.T.ravel()[:total]


def tokenise(docs: DataFrame, tokenizer: str, end_id: int, file_tokens: int) -> DataFrame:
    """Rows of up to about ``file_tokens`` ids: the documents of a file, their lengths and their ids, in order."""
    schema = pa.schema(
        [("part", pa.int32()), ("number", pa.int32()), ("docs", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("ids", pa.binary())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, width = TaskContext.get().partitionId(), coder(tokenizer, end_id).dtype.itemsize
        number, names, data, held = 0, [], [], 0

        def row() -> pa.RecordBatch:
            lengths = [len(x) // width for x in data]
            return pa.RecordBatch.from_pylist(
                [{"part": part, "number": number, "docs": names, "lengths": lengths, "ids": b"".join(data)}], schema
            )

        for rows, ids in encoded(batches, tokenizer, end_id):
            names += rows.column("doc_id").to_pylist()
            data += ids
            held += sum(map(len, ids))
            if held >= file_tokens * width:
                yield row()
                number, names, data, held = number + 1, [], [], 0
        if names:
            yield row()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    return ordered.mapInArrow(run, "part int, number int, docs array<long>, lengths array<long>, ids binary")


def write_files(docs: DataFrame, tokenizer: str, end_id: int = 2, file_tokens: int = 4_000_000) -> DataFrame:
    """Write all documents and return the table of files: ``path``, ``tokens`` and ``start``, the ids before them."""
    tokens = materialize(tokenise(docs, tokenizer, end_id, file_tokens), "ordered-tokens")
    own = coder(tokenizer, end_id)
    size, dtype = own.size, own.dtype.str

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                total += np.bincount(np.frombuffer(ids.as_buffer(), dtype), minlength=size)
        yield pa.RecordBatch.from_pydict({"id": np.flatnonzero(total), "n": total[total > 0]})

    counts = np.zeros(size, np.int64)
    for row in tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]  # one row for each id of the vocabulary at most
    lengths = code_lengths(counts)
    codes, _ = canonical(lengths)
    folder = new_folder(docs.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, number, docs, sizes, data in zip(*batch.columns, strict=True):
                ids = np.frombuffer(data.as_buffer(), dtype)
                bits, offsets = encode(ids, codes, lengths)
                path, out = create(folder, ".ids")
                with out:
                    head = {"documents": docs.as_py(), "tokens": len(ids), "blocks": len(offsets), "vocabulary": size}
                    out.write(json.dumps(head).encode() + b"\n")
                    for array in (sizes.values.to_numpy().astype("<i8"), offsets.astype("<i8"), lengths):
                        out.write(array.tobytes())
                    out.write(bits)
                yield pa.RecordBatch.from_pydict({"part": [part], "number": [number], "path": [path], "tokens": [len(ids)]})

    files = materialize(tokens.mapInArrow(write, "part int, number int, path string, tokens long"), "token-file-list")
    # One short row per file and per part: the parts' totals are summed first, then the files within a part.
    parts = files.groupBy("part").agg(F.sum("tokens").alias("part_tokens"))
    in_order = parts.select("part", (F.sum("part_tokens").over(Window.orderBy("part")) - F.col("part_tokens")).alias("part_start"))
    before = F.sum("tokens").over(Window.partitionBy("part").orderBy("number")) - F.col("tokens")
    return files.join(in_order, "part").select("path", "tokens", (F.col("part_start") + before).alias("start"))


def read_file(path: str) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """The documents of a file, their lengths, and all their ids."""
    with open_file(path) as file:
        data = file.read()
    head, _, body = data.partition(b"\n")
    head = json.loads(head)
    n_docs, n_blocks = len(head["documents"]), head["blocks"]
    sizes = np.frombuffer(body, "<i8", n_docs)
    offsets = np.frombuffer(body, "<i8", n_blocks, 8 * n_docs)
    lengths = np.frombuffer(body, np.uint8, head["vocabulary"], 8 * (n_docs + n_blocks))
    bits = body[8 * (n_docs + n_blocks) + head["vocabulary"] :]
    return head["documents"], sizes, decode(bits, offsets, head["tokens"], lengths)


def read_documents(files: DataFrame, with_ids: bool = False) -> DataFrame:
    """One row per document of the files: its place among all ids, length, checksum, and its ids if asked for."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                docs, sizes, ids = read_file(path)
                starts = np.cumsum(sizes) - sizes
                own = [ids[s : s + n] for s, n in zip(starts.tolist(), sizes.tolist(), strict=True)]
                for k in range(0, len(docs), 2000):
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(docs[k : k + 2000], pa.int64()),
                            pa.array(first + starts[k : k + 2000]),
                            pa.array(sizes[k : k + 2000]),
                            pa.array([checksum(x) for x in own[k : k + 2000]], pa.int64()),
                            pa.array([x if with_ids else None for x in own[k : k + 2000]], pa.list_(pa.uint32())).cast(pa.list_(pa.int64())),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"],
                    )

    return spread(files.select("path", "start")).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<long>")
