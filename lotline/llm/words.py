"""Vectorised word and n-gram hashes of a text, for use inside Spark tasks.

A word is a maximal run of bytes other than the ASCII white space characters. All hashes
are 64-bit and depend on the bytes alone, so they agree between tasks and machines.
"""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True

LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

# Longest stretch of a text whose arrays are held at once.
BLOCK_BYTES = 1 << 22

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values whose low and high bits all vary."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = _powers(4096)


def _powers_upto(n: int) -> np.ndarray:
    return _POWERS[:n] if n <= len(_POWERS) else _powers(n)


def word_spans(data: np.ndarray, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where each word starts and ends (exclusive); ``separators`` by byte value."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~separators[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[0::2], edges[1::2]


def spans_hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each non-empty span ``data[start:end]``; spans ascend and do not overlap."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    total = int(lengths.sum())
    first = np.cumsum(lengths) - lengths
    within = np.arange(total) - np.repeat(first, lengths)
    at = within + np.repeat(starts, lengths)
    values = _BYTE_VALUES[data[at]] * _powers_upto(int(lengths.max()))[within]
    return mixed(np.add.reduceat(values, first) + lengths.astype(np.uint64))


def beginnings_hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """:func:`spans_hashed` of the spans, and of their first bytes for each of ``sizes``."""
    if not len(starts):
        return [np.empty(0, np.uint64)] * (1 + len(sizes))
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    values = _BYTE_VALUES[data[within + np.repeat(starts, lengths)]] * _powers_upto(int(lengths.max()))[within]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
    found = [lengths, *(np.minimum(lengths, n) for n in sizes)]
    return [mixed(sums[first + n] - sums[first] + n.astype(np.uint64)) for n in found]


def blocks(text: bytes, size: int = BLOCK_BYTES):
    """``text`` in pieces of about ``size`` bytes that end at white space, never inside a word."""
    begin = 0
    while len(text) - begin > size:
        end = begin + size
        while end < len(text) and not SPACE[text[end]]:
            end += 1
        yield text[begin:end]
        begin = end
    yield text[begin:]


def word_hashes(text: bytes) -> np.ndarray:
    """Hash of each word of a UTF-8 text, in order."""
    parts = []
    for block in blocks(text):
        data = np.frombuffer(block, np.uint8)
        parts.append(spans_hashed(data, *word_spans(data)))
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def ngram_hashes(items: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive items; empty when there are fewer."""
    if len(items) < n:
        return np.empty(0, np.uint64)
    width = len(items) - n + 1
    total = np.zeros(width, np.uint64)
    for i in range(n):
        total = total * _BASE + items[i : i + width]
    return mixed(total)


def shingle_set(text: str, n: int) -> np.ndarray:
    """Sorted distinct hashes of the ``n``-word shingles of a text, letters A-Z lower-cased.

    A text with fewer than ``n`` words has its whole word sequence as its only shingle; a
    text without words has none.
    """
    words = word_hashes(text.encode("utf-8", "surrogatepass").translate(LOWER_ASCII))
    if not len(words):
        return words
    return np.unique(ngram_hashes(words, min(n, len(words))))
