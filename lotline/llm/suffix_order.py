"""Deep-shallow sorting of many suffixes of one buffer, up to a fixed length.

Multikey quicksort orders the suffixes by their first ``SHALLOW_BYTES``. Groups that are
still equal then, with long common prefixes, are ordered by blind tries: each node stores
only the position where its suffixes first differ and branches on the byte there, so a
common prefix is never compared byte by byte. All tries grow together, level by level.
"""

from __future__ import annotations

import numpy as np

SHALLOW_WORDS = 4
SHALLOW_BYTES = 8 * SHALLOW_WORDS

# Parts of at most this many suffixes are sorted at once instead of being split further.
SMALL_PART = 4096


def eight_byte_words(buffer: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number that compares like the bytes."""
    words = buffer.astype(np.uint64)
    for n in (1, 2, 4):
        words = (words[:-n] << np.uint64(8 * n)) | words[n:]
    return words


def _shallow(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by the first words, and a group number that equal beginnings share."""
    order = np.arange(len(starts))
    parts = [(0, len(starts), 0)]
    while parts:
        low, high, depth = parts.pop()
        if high - low < 2 or depth == SHALLOW_WORDS:
            continue
        part = order[low:high]
        if high - low <= SMALL_PART:
            keys = [words[starts[part] + 8 * d] for d in range(SHALLOW_WORDS - 1, depth - 1, -1)]
            order[low:high] = part[np.lexsort(keys)]
            continue
        key = words[starts[part] + 8 * depth]
        pivot = np.partition(key[:: len(key) // 63], 32)[32]
        less, equal = part[key < pivot], part[key == pivot]
        order[low:high] = np.concatenate([less, equal, part[key > pivot]])
        first, last = low + len(less), low + len(less) + len(equal)
        parts += [(low, first, depth), (first, last, depth + 1), (last, high, depth)]
    differs = np.zeros(len(starts), dtype=bool)
    for d in range(SHALLOW_WORDS):
        key = words[starts[order] + 8 * d]
        differs[1:] |= key[1:] != key[:-1]
    return order, np.cumsum(differs)


def _first_difference(words: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Position of the first byte in which suffixes at ``a`` and ``b`` differ, at most ``length``."""
    found = np.full(len(a), length)
    open_ = np.arange(len(a))
    for at in [*range(SHALLOW_BYTES, length - 8, 8), length - 8]:
        apart = words[a[open_] + at] ^ words[b[open_] + at]
        hit = apart != 0
        equal_bytes = sum((apart[hit] < np.uint64(1 << bits)).astype(np.int64) for bits in range(8, 64, 8))
        found[open_[hit]] = at + equal_bytes
        open_ = open_[~hit]
    return found


def deep_shallow_order(buffer: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorts the strings ``buffer[start : start + length]``.

    Returns the order of ``starts`` and, in that order, a number that only equal strings
    share. ``length`` is over ``SHALLOW_BYTES`` + 8, and every string lies in the buffer.
    """
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    words = eight_byte_words(buffer)
    order, group = _shallow(words, starts)
    group = group * 1
    active = np.arange(len(order))  # places in the order whose node may still branch
    boundary = np.concatenate([[True], group[1:] != group[:-1]])
    while len(active):
        own = np.cumsum(boundary)[active]
        heads = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        sizes = np.diff(np.concatenate([heads, [len(active)]]))
        several = np.repeat(sizes > 1, sizes)
        active, own = active[several], own[several]
        if not len(active):
            break
        heads = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        sizes = np.diff(np.concatenate([heads, [len(active)]]))
        at = starts[order[active]]
        branch = np.minimum.reduceat(_first_difference(words, at, np.repeat(at[heads], sizes), length), heads)
        splits = np.repeat(branch < length, sizes)
        active, own, at, branch = active[splits], own[splits], at[splits], np.repeat(branch, sizes)[splits]
        if not len(active):
            break
        byte = buffer[at + branch]
        moved = np.lexsort((byte, own))
        order[active] = order[active][moved]
        own, byte = own[moved], byte[moved]
        boundary[active] = np.concatenate([[True], (own[1:] != own[:-1]) | (byte[1:] != byte[:-1])])
    return order, np.cumsum(boundary)
