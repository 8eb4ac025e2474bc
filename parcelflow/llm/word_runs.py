"""Hashes of runs of words in many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Bytes of text that are hashed at once; a longer text is hashed by itself.
PART = 1 << 20
SOLID = np.ones(256, bool)
SOLID[[9, 10, 11, 12, 13, 32]] = False
# The first 0 to 8 bytes of a little-endian number.
MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# An odd factor for each of the two hashes of a run, and its inverse modulo 2^64.
FACTORS = tuple((np.uint64(f), np.uint64(pow(f, -1, 1 << 64))) for f in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93))


def scattered(numbers: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit numbers that changes half of the bits on average."""
    numbers = (numbers ^ numbers >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    numbers = (numbers ^ numbers >> np.uint64(32)) * np.uint64(0xA0761D6478BD642F)
    return numbers ^ numbers >> np.uint64(32)


class WordRuns:
    """Words of some texts, numbered throughout. ``text`` tells which text a word belongs to, ``counts`` how
    many a text has, and words ``bounds[i]`` up to ``bounds[i + 1]`` are those of text ``i``."""

    def __init__(self, texts: list[bytes | None]):
        data = np.frombuffer(b" ".join([b"", *(t or b"" for t in texts), b" " * 8]), np.uint8)
        solid = SOLID[data]
        edges = np.flatnonzero(solid[1:] != solid[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        offsets = np.cumsum([1, *(len(t or b"") + 1 for t in texts)])
        self.bounds = np.searchsorted(starts, offsets)
        self.counts = np.diff(self.bounds)
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        hashes = scattered((ends - starts).astype(np.uint64))
        pieces, left, at = np.lib.stride_tricks.sliding_window_view(data, 8), ends - starts, np.arange(len(starts))
        while len(at):
            piece = pieces[ends[at] - left].view("<u8").ravel() & MASKS[np.minimum(left, 8)]
            hashes[at] = scattered(hashes[at] + piece)
            at, left = at[left > 8], left[left > 8] - 8
        self._sums = []
        for number, (factor, inverse) in enumerate(FACTORS):
            powers, back = (np.cumprod(np.full(len(hashes) + 1, f, np.uint64)) for f in (factor, inverse))
            values = scattered(hashes + np.uint64(number))
            self._sums.append((np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers[:-1])]), back))

    def runs(self, first: np.ndarray, end: np.ndarray, other: bool = False) -> np.ndarray:
        """Hashes of the runs from word ``first`` up to ``end``; ``other`` gives a second, independent one."""
        sums, back = self._sums[other]
        return scattered((sums[end] - sums[first]) * back[first])

    def blocks(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all runs of ``size`` words. The lowest 16 bits of these hashes are zero: 48 are
        enough to find candidates and take less room in a shuffle."""
        at = np.arange(len(self.text))
        at = at[at + size <= self.bounds[self.text + 1]]
        return at, self.runs(at, at + size) >> np.uint64(16) << np.uint64(16)


def parts(texts: list[bytes | None]) -> Iterator[tuple[int, WordRuns]]:
    """Texts in parts of about ``PART`` bytes, each with the number of its first text."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text or b"") > PART:
            yield start, WordRuns(texts[start:i])
            start, size = i, 0
        size += len(text or b"")
    if start < len(texts):
        yield start, WordRuns(texts[start:])
