"""Sort the suffixes of a byte string by two-stage sorting, and compare neighbours."""

from __future__ import annotations

import numpy as np


def leading_words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    out = np.zeros(len(text), np.uint64)
    for i in range(8):
        out = out << np.uint64(8) | padded[i:i + len(text)]
    return out


def _sort_directly(at: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Sort positions by the ``depth`` bytes from there on, eight at a time; after each step only
    positions that are still tied are sorted further."""
    at = at[np.argsort(words[at], kind="stable")]
    tied = np.arange(len(at))
    group = np.zeros(len(at), np.int64)
    for offset in range(0, depth, 8):
        def keys(spots: np.ndarray) -> np.ndarray:
            from_here = at[spots] + offset
            return np.where(from_here < len(words), words[np.minimum(from_here, len(words) - 1)], 0)

        if offset:
            key = keys(tied)
            order = np.lexsort((key, group))
            at[tied], group = at[tied][order], group[order]
        key = keys(tied)
        new = np.ones(len(tied), bool)
        new[1:] = (key[1:] != key[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(new)
        more = np.bincount(group, minlength=1)[group] > 1
        tied, group = tied[more], group[more]
        if not len(tied):
            break
    return at


def suffix_array(text: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text``, sorted by at least their first ``depth`` bytes.

    Only suffixes smaller than their successor (the suffix one byte later) are sorted directly. The
    others follow from a scan over buckets of first bytes in ascending order: when a suffix has its
    place, the larger suffix that starts one byte earlier takes the next place in its own bucket.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    # Inside a run of equal bytes, the byte after the run decides.
    turn = np.where(text[:-1] != text[1:], np.arange(n - 1), n - 1)
    turn = np.append(np.minimum.accumulate(turn[::-1])[::-1], n - 1)
    smaller = np.append(text, 0)[turn + 1] > text
    smaller[turn == n - 1] = False
    direct = _sort_directly(np.flatnonzero(smaller), words, depth)
    bounds = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        level, bucket = np.concatenate(waiting[byte] or [np.zeros(0, np.int64)]), []
        while len(level):
            bucket.append(level)
            level = level[level > 0] - 1
            level = level[(text[level] == byte) & ~smaller[level]]
        bucket.append(direct[bounds[byte]:bounds[byte + 1]])
        placed = np.concatenate(bucket)
        out.append(placed)
        earlier = placed[placed > 0] - 1
        earlier = earlier[(text[earlier] > byte) & ~smaller[earlier]]
        earlier = earlier[np.argsort(text[earlier], kind="stable")]
        first, start = np.unique(text[earlier], return_index=True)
        for value, part in zip(first.tolist(), np.split(earlier, start[1:]) if len(first) else []):
            waiting[value].append(part)
    return np.concatenate(out)


def share_prefix(a: np.ndarray, b: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """Whether the suffixes at ``a`` and ``b`` agree in their first ``length`` bytes (8 or more)."""
    same = np.arange(len(a))
    for offset in [*range(0, length - 8, 8), length - 8]:
        same = same[words[a[same] + offset] == words[b[same] + offset]]
    out = np.zeros(len(a), bool)
    out[same] = True
    return out
