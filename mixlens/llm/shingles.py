"""Sets of word shingles as 64-bit hashes, computed for many texts at once.

Words are compared without regard to the case of A to Z.  A text's set holds each run of five words once;
a shorter text is one run.  Word hashes come from prefix sums over the bytes of all texts, so no
Python object is made for a word.
"""

from __future__ import annotations

import numpy as np

WORDS = 5
_BASE = 0x9E3779B97F4A7C15 | 1
_GAP = np.zeros(256, bool)
_GAP[[0x20, *range(0x09, 0x0E)]] = True
_PLACE = np.random.default_rng(11).integers(1 << 62, size=WORDS + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread all bits of each number over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def sets(self, texts: list[str | None], slice_bytes: int = 1 << 20) -> list[np.ndarray]:
        """The sorted shingle hashes of each text."""
        out: list[np.ndarray] = []
        held, size = [], 0
        for text in texts:
            held.append((text or "").encode("utf-8", "surrogatepass"))
            size += len(held[-1])
            if size >= slice_bytes:
                out += self._sets(held)
                held, size = [], 0
        return out + (self._sets(held) if held else [])

    def _sets(self, texts: list[bytes]) -> list[np.ndarray]:
        data = np.frombuffer(b" " + b" ".join(texts).lower() + b" ", np.uint8)
        if len(data) > len(self.up):
            self.up, self.down = _powers(_BASE, len(data)), _powers(pow(_BASE, -1, 1 << 64), len(data))
        edges = np.flatnonzero(np.diff(_GAP[data]))
        starts, ends = edges[::2] + 1, edges[1::2] + 1
        sums = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[: len(data)])
        words = mix((sums[ends - 1] - sums[starts - 1]) * self.down[starts])
        bounds = np.searchsorted(starts, np.cumsum([1, *(len(t) + 1 for t in texts)]))
        n_runs = max(0, len(words) - WORDS + 1)
        runs = sum((words[k : k + n_runs] * _PLACE[k] for k in range(WORDS)), np.zeros(n_runs, np.uint64))
        runs, found = mix(runs), []
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            n = last - first
            if n >= WORDS:
                found.append(np.unique(runs[first : last - WORDS + 1]))
            elif n:
                found.append(mix((words[first:last] * _PLACE[:n]).sum(keepdims=True) + np.full(1, n, np.uint64) * _PLACE[WORDS]))
            else:
                found.append(np.empty(0, np.uint64))
        return found


def bitmap(hashes: np.ndarray) -> bytes:
    """One bit per hash; the width is a power of two of at least eight times as many bits."""
    width = max(64, 1 << int(8 * len(hashes) - 1).bit_length()) if len(hashes) else 64
    bits = np.zeros(width, bool)
    bits[(hashes & np.uint64(width - 1)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()
