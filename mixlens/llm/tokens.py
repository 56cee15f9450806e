"""Fast, exact token ids for whole texts.

The tokenizers cut a text into words, numbers and marks, and no token crosses such a cut.  Texts are therefore
cut into pieces with NumPy, for many texts at once, and the ids of a piece are remembered in flat arrays.
Running text repeats most of its pieces, so few of them reach the tokenizer, and no Python object is made
for the others.

A piece may hold several of the tokenizer's own parts, but never a part of one: where a cut would depend on
characters beyond ASCII and the letters from U+00C0 to U+00FF, none is made.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Kinds of bytes: a space, other white space, a letter, an apostrophe, other ASCII, part of any other character,
# and the zero byte between two texts.
SPACE, GAP, LETTER, QUOTE, MARK, OTHER, EDGE = range(7)
_KIND = np.full(256, MARK, np.uint8)
_KIND[0x80:] = OTHER
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = LETTER
_KIND[0x09:0x0E], _KIND[0x20], _KIND[0x27] = GAP, SPACE, QUOTE
_WIDE = "\x85\xa0  -     　"
_WIDE_GAP, _MIXED_GAP = re.compile(f"[{_WIDE}]"), re.compile(f"[\t-\r ][{_WIDE}]|[{_WIDE}][\t-\r ]")
_SIMPLE = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_LOW = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)  # the low k bytes
_PLACE = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


def _cuts(keeps_gaps: bool) -> np.ndarray:
    """Whether a piece begins between two kinds of bytes, at ``8 * before + after``."""
    table = np.zeros((8, 8), bool)
    table[EDGE], table[:, EDGE] = True, True
    table[LETTER, [QUOTE, MARK]] = table[MARK, LETTER] = True
    table[LETTER : OTHER + 1, [SPACE, GAP]] = True
    table[GAP, LETTER : OTHER + 1] = True
    table[SPACE, LETTER : OTHER + 1] = not keeps_gaps  # a kept space belongs to the word after it
    return table.ravel()


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``start``, ``start + 1``, ... of each run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class PieceTable:
    """Remembers the ids of pieces in flat arrays, under the pieces' own bytes.

    A piece of up to 23 bytes is its own key, and a longer one is known by a 184-bit digest.  When ``pieces``
    or ``ids`` are exceeded, the pieces that were not met again since they were learnt are forgotten.  If that is
    not enough, all are.
    """

    def __init__(self, dtype: np.dtype, pieces: int = 1 << 19, ids: int = 1 << 22):
        self.dtype, self.limit, self.id_limit = dtype, pieces, ids
        self.slots = np.zeros(1 << (2 * pieces - 1).bit_length(), np.int32)
        self._clear()

    def _clear(self) -> None:
        self.slots[:] = 0
        self.n, self.n_ids = 1, 0  # entry 0 stands for a free slot
        self.keys = np.zeros((3, 1024), np.uint64)
        self.first, self.count, self.again = np.zeros(1024, np.int64), np.zeros(1024, np.int64), np.zeros(1024, bool)
        self.ids = np.zeros(4096, self.dtype)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        h = (keys[0] * _PLACE[0]) ^ (keys[1] * _PLACE[1]) ^ (keys[2] * _PLACE[2])
        h = (h ^ (h >> np.uint64(29))) * _PLACE[0]
        return (h >> np.uint64(32)).astype(np.int64) & (len(self.slots) - 1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The entry of each key, 0 for an unknown one."""
        place = self._slot(keys)
        out = self.slots[place]
        other = np.flatnonzero((out > 0) & ~self._same(out, keys))
        place = place[other]
        while len(other):
            place = (place + 1) & (len(self.slots) - 1)
            out[other] = self.slots[place]
            on = (out[other] > 0) & ~self._same(out[other], keys[:, other])
            other, place = other[on], place[on]
        return out

    def _same(self, entries: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return (self.keys[0][entries] == keys[0]) & (self.keys[1][entries] == keys[1]) & (self.keys[2][entries] == keys[2])

    def add(self, keys: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        """Distinct new keys with the number of their ids, and all their ids in order."""
        n, total = self.n + keys.shape[1], self.n_ids + len(ids)
        if n > len(self.slots) // 2 + len(self.slots) // 4:  # one call may bring more pieces than the table was made for
            old = self.keys[:, 1 : self.n]
            self.slots = np.zeros(1 << (2 * n - 1).bit_length(), np.int32)
            self._place(old, np.arange(1, self.n))
        for name, size in (("keys", n), ("first", n), ("count", n), ("again", n), ("ids", total)):
            own = getattr(self, name)
            if size > (room := own.shape[-1]):
                grown = np.zeros((*own.shape[:-1], max(size, room * 3 // 2)), own.dtype)
                grown[..., :room] = own
                setattr(self, name, grown)
        self.keys[:, self.n : n], self.count[self.n : n], self.ids[self.n_ids : total] = keys, counts, ids
        self.first[self.n : n] = self.n_ids + np.cumsum(counts) - counts
        self.again[self.n : n] = False
        self._place(keys, np.arange(self.n, n))
        self.n, self.n_ids = n, total

    def _place(self, keys: np.ndarray, entries: np.ndarray) -> None:
        place = self._slot(keys)
        while len(entries):
            free = self.slots[place] == 0
            self.slots[place[free]] = entries[free]
            lost = self.slots[place] != entries
            entries, place = entries[lost], (place[lost] + 1) & (len(self.slots) - 1)

    def tidy(self) -> None:
        """Forget rare pieces when there are too many."""
        if self.n <= self.limit and self.n_ids <= self.id_limit:
            return
        kept = np.flatnonzero(self.again[1 : self.n]) + 1
        keys, counts, ids = self.keys[:, kept], self.count[kept], self.ids[ragged(self.first[kept], self.count[kept])]
        self._clear()
        if len(kept) <= self.limit // 2 and len(ids) <= self.id_limit // 2:
            self.add(keys, counts, ids)


class PieceCoder:
    """Cuts texts into pieces and puts the ids of the pieces together.

    ``learn`` gives the ids of each of some pieces.  ``keeps_gaps`` tells whether white space has ids, and
    ``folds_case`` whether A to Z count as small letters.
    """

    def __init__(self, learn: Callable[[list[str]], list[list[int]]], dtype: np.dtype, keeps_gaps: bool, folds_case: bool = False, **limits: int):
        self.learn, self.keeps_gaps = learn, keeps_gaps
        self.table, self.cuts = PieceTable(dtype, **limits), _cuts(keeps_gaps)
        self.fold = np.arange(256, dtype=np.uint8)
        if folds_case:
            self.fold[0x41:0x5B] += 0x20

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; a null text counts as empty."""
        self.table.tidy()
        whole = {i: self.learn([t])[0] for i, t in enumerate(texts) if t and self.uncut(t)}
        raw = [b"" if i in whole else (t or "").encode() for i, t in enumerate(texts)]
        data = self.fold[np.frombuffer(b"\0" + b"\0".join(raw) + b"\0", np.uint8)]
        edges = np.cumsum([0, *(len(r) + 1 for r in raw)])
        starts, ends = self.pieces(data, edges)
        entries = self.entries(data, starts, ends)
        counts = self.table.count[entries]
        ids = self.table.ids[ragged(self.table.first[entries], counts)]
        bounds = np.append(0, np.cumsum(counts))[np.searchsorted(starts, edges)].tolist()
        return [np.array(whole[i], ids.dtype) if i in whole else ids[a:b] for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True))]

    def uncut(self, text: str) -> bool:
        """Gaps in which ASCII and other white space meet are cut by the tokenizer alone."""
        return self.keeps_gaps and not text.isascii() and _WIDE_GAP.search(text) is not None and _MIXED_GAP.search(text) is not None

    def pieces(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the pieces start and end, in texts with a zero byte at each of ``edges``."""
        kind = _KIND[data]
        latin = np.flatnonzero(data == 0xC3)
        # All of them are letters but the signs of multiplication and division.
        kind[latin] = kind[latin + 1] = np.where((data[latin + 1] & 0xDF) != 0x97, LETTER, OTHER)
        kind[edges] = EDGE
        begins = self.cuts[(kind[:-1] << 3) | kind[1:]]
        if self.keeps_gaps:
            # The last of several gaps stands apart from those before it, unless the text ends there.
            gap = kind <= GAP
            run = np.flatnonzero(gap[1:-1] & gap[:-2])
            begins[run] = (kind[run + 2] != EDGE) & ~gap[run + 2]
        starts = np.flatnonzero(begins) + 1
        ends = np.append(starts[1:], len(data))
        used = kind[starts] != EDGE if self.keeps_gaps else (kind[starts] != EDGE) & (kind[starts] > GAP)
        return starts[used], ends[used]

    def entries(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The table's entry of each piece, after unknown ones have been learnt."""
        lengths = ends - starts
        words = np.ndarray(len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,))
        keys = np.zeros((3, len(starts)), np.uint64)
        keys[0] = words[starts] & _LOW[np.minimum(lengths, 8)]
        for k in (1, 2):
            long = np.flatnonzero(lengths > 8 * k)
            keys[k, long] = words[np.minimum(starts[long] + 8 * k, len(data))] & _LOW[np.minimum(lengths[long] - 8 * k, 8)]
        keys[2] = keys[2] & _LOW[7] | np.minimum(lengths, 24).astype(np.uint64) << np.uint64(56)
        for i in np.flatnonzero(lengths > 23).tolist():
            keys[:, i] = np.frombuffer(hashlib.blake2b(data[starts[i] : ends[i]], digest_size=23).digest() + b"\xff", "<u8")
        entries = self.table.find(keys)
        self.table.again[entries] = True
        unknown = np.flatnonzero(entries == 0)
        if len(unknown):
            raw = data.tobytes()
            new: dict[bytes, int] = {}
            for i, a, b in zip(unknown.tolist(), starts[unknown].tolist(), ends[unknown].tolist(), strict=True):
                new.setdefault(raw[a:b], i)
            found = self.learn([piece.decode() for piece in new])
            self.table.add(keys[:, list(new.values())], np.array([len(x) for x in found]), np.array([i for x in found for i in x], self.table.dtype))
            entries[unknown] = self.table.find(keys[:, unknown])
        return entries


class TokenCoder(PieceCoder):
    """Ids of texts by a BPE tokenizer's file, as little-endian bytes of ``dtype``; ``end_id`` closes each text.

    The tokenizer must cut texts into runs of letters, of digits and of marks, with the usual English endings
    after an apostrophe.  Whether it keeps white space and case is tried out.
    """

    def __init__(self, path: str, end_id: int | None = None, **limits: int):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        dtype = np.dtype("<u2") if self.size <= 1 << 16 else np.dtype("<u4")
        keeps_gaps, self.folds_case = self.whole("a\n b") != self.whole("a b"), self.whole("A B") == self.whole("a b")
        super().__init__(self.learn_ids, dtype, keeps_gaps, self.folds_case, **limits)
        self.dtype = dtype
        self.end = b"" if end_id is None else dtype.type(end_id).tobytes()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # The model's own letters for the bytes of a simple piece.
        spelt = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {ord(c): spelt.pre_tokenize_str(c)[0][0] for c in " " + "".join(map(chr, range(0xC0, 0x100)))}

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def learn_ids(self, pieces: list[str]) -> list[list[int]]:
        """A run of letters goes to the model at once; all else takes the tokenizer's whole way."""
        return [
            [t.id for t in self.model.tokenize((p.lower() if self.folds_case else p).translate(self.letters))] if _SIMPLE.fullmatch(p) else self.whole(p)
            for p in pieces
        ]

    def uncut(self, text: str) -> bool:
        return any(t in text for t in self.special) or super().uncut(text)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        return [ids.tobytes() + self.end for ids in super().encode(texts)]

    def ids(self, data: bytes) -> np.ndarray:
        return np.frombuffer(data, self.dtype)


@lru_cache(maxsize=1)
def coder(path: str, end_id: int | None) -> TokenCoder:
    """One coder for each Python worker, kept from task to task."""
    return TokenCoder(path, end_id)


def slices(batches: Iterator[pa.RecordBatch], size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of the batches whose ``text`` column holds about ``size`` bytes, or one longer text."""
    for batch in batches:
        if batch.num_rows:
            before = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy())
            cuts = np.flatnonzero(np.diff(before // size, prepend=0)).tolist()
            for start, end in pairwise(sorted({0, *cuts, batch.num_rows})):
                yield batch.slice(start, end - start)


def encoded(batches: Iterator[pa.RecordBatch], path: str, end_id: int | None) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with the ids of their ``text`` column."""
    own = coder(path, end_id)
    for part in slices(batches):
        yield part, own.encode(part.column("text").to_pylist())


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4", copy=False))
