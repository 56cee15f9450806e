"""Byte-level BPE in time linear in the text, from a file of token ranks.

An Aho-Corasick automaton over all tokens finds the longest token at each byte of a piece; bytes are mapped to
Latin-1 characters for it.  The encoder takes the longest token, goes on behind it, and steps back to a shorter
one where two tokens could not stand side by side in the true encoding.  Whether they can depends on the two tokens
alone, and is remembered.  So the merges themselves are never replayed, and the ids are still the same.

A piece is one match of the split pattern.  Texts are cut and pieces are remembered as in ``tokens``.  A null text counts
as empty, and repeated rows are encoded alike.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mixlens.llm.tokens import PieceCoder, slices

# The split pattern of the tokenizers' rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class BytePairs:
    """Encodes single pieces.  ``ranks`` gives the id of each token, which is its merge's rank too."""

    def __init__(self, ranks: dict[bytes, int], memo: int = 1 << 19):
        import ahocorasick

        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.memo, self.pairs = memo, {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.automaton = ahocorasick.Automaton()
        for rank, token in sorted(self.tokens.items()):
            if len(token) == 1 or self._find_halves(rank, token):
                self.automaton.add_word(token, rank)
        self.automaton.make_automaton()
        self.shorter = {rank: self._prefix(self.tokens[rank]) for rank in self.automaton.values()}

    def _find_halves(self, rank: int, token: str) -> bool:
        """The two tokens whose merge makes this one.  A token that no merges lead to only stands for a whole piece."""
        for cut in range(1, len(token)):
            left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
            if left is not None and right is not None and self._formed(left) < rank > self._formed(right) and self._apart(left, right, rank):
                self.halves[rank] = (left, right)
                return True
        return False

    def _formed(self, token: int) -> int:
        """When the token is merged; single bytes are there from the start, and tokens without halves never come."""
        return -1 if len(self.tokens[token]) == 1 else token if token in self.halves else 1 << 60

    def _prefix(self, token: str) -> int | None:
        """The longest shorter token that this one begins with."""
        for end in range(len(token) - 1, 0, -1):
            if (rank := self.ranks.get(token[:end])) is not None and (end == 1 or rank in self.halves):
                return rank
        return None

    def _apart(self, left: int, right: int, until: int) -> bool:
        """Whether no merge of a rank below ``until`` joins two neighbouring tokens over their common border.

        The tokens' own merges are undone from the last to the first.  ``left`` and ``right`` are then the parts
        at the border, and each lasts until the merge that takes it into a larger part.  Of merges of the same rank,
        the one further left comes first.
        """
        left_until = right_until = until
        while True:
            joined = self.ranks.get(self.tokens[left] + self.tokens[right])
            if joined is not None and joined < left_until and joined <= right_until and joined < until:
                return False
            if left not in self.halves and right not in self.halves:
                return True
            if self._formed(left) > self._formed(right):
                left_until, left = left, self.halves[left][1]
            else:
                right_until, right = right, self.halves[right][0]

    def compatible(self, left: int, right: int) -> bool:
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= self.memo:
                self.pairs.clear()
            known = self.pairs[left, right] = self._apart(left, right, 1 << 60)
        return known

    def encode(self, piece: bytes) -> list[int]:
        text = piece.decode("latin-1")
        if (whole := self.ranks.get(text)) is not None:
            return [whole]
        tokens, longest = self.tokens, {}
        for end, token in self.automaton.iter(text):  # a longer token at the same place comes later
            longest[end + 1 - len(tokens[token])] = token
        found: list[int] = []
        closed = bytearray(len(text) + 1)  # places from which no encoding leads to the end
        place, token = 0, longest[0]
        while place < len(text):
            end = place + len(tokens[token])
            if not closed[end] and (not found or self.compatible(found[-1], token)):
                found.append(token)
                place, token = end, longest.get(end)
            elif (less := self.shorter[token]) is not None:
                token = less
            else:
                closed[place] = 1
                token = found.pop()
                place -= len(tokens[token])
        return found


class ByteCoder(PieceCoder):
    """Encodes whole texts by the ranks in a file, and decodes ids to bytes."""

    def __init__(self, path: str, pattern: str = PATTERN, **limits: int):
        import regex

        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.pairs, self.split = BytePairs(ranks), regex.compile(pattern).findall
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes[rank] = token
        super().__init__(self.learn_ids, np.dtype("<u4"), keeps_gaps=True, **limits)

    def learn_ids(self, pieces: list[str]) -> list[list[int]]:
        return [[i for part in self.split(piece) for i in self.pairs.encode(part.encode())] for piece in pieces]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def byte_coder(path: str) -> ByteCoder:
    """One coder for each Python worker, kept from task to task."""
    return ByteCoder(path)


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and the ``ids`` of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            ids = byte_coder(ranks).encode(part.column("text").to_pylist())
            places = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = np.concatenate(ids).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), pa.ListArray.from_arrays(places, flat)], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(rows: DataFrame, ranks: str) -> DataFrame:
    """``doc_id``, ``ids`` and the bytes that the ids stand for, as ``decoded``; null ids stand for none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [byte_coder(ranks).decode(ids.values.to_numpy()) if ids.is_valid else b"" for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=["doc_id", "ids", "decoded"])

    return rows.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")
