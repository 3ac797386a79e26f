"""Words, lines and word windows of many texts at once, as numpy arrays.

A text is a run of UTF-8 bytes.  Words are maximal runs without white space
(space, tab, newline, vertical tab, form feed, carriage return).  Words and
lines are compared by 64-bit hashes: a polynomial over random byte codes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

POLYNOMIAL_BASE = 0x9E3779B97F4A7C15
_SEGMENT = 1 << 17


def byte_table(members: bytes) -> np.ndarray:
    """A lookup table that is true for the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


WHITE_SPACE = byte_table(b" \t\n\v\f\r")
NEWLINE = byte_table(b"\n")
EXACT_CODES = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64)
FOLDED_CODES = EXACT_CODES.copy()
FOLDED_CODES[ord("A"):ord("Z") + 1] = EXACT_CODES[ord("a"):ord("z") + 1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finalizer of splitmix64)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    values = np.full(count, base, dtype=np.uint64)
    values[:1] = 1
    return np.multiply.accumulate(values)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts."""
    _, offsets, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    if not len(texts) or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    edges = np.frombuffer(offsets, dtype=width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, dtype=np.uint8)[edges[0]:edges[-1]], edges - edges[0]


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A hash of the bytes in each span; spans are in order and don't overlap."""
    out = np.empty(len(start), dtype=np.uint64)
    low = 0
    while low < len(start):
        base = int(start[low])
        high = max(low + 1, int(np.searchsorted(end, base + _SEGMENT, side="right")))
        piece = data[base:int(end[high - 1])]
        size = max(_SEGMENT, 1 << int(len(piece)).bit_length()) + 1
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(codes[piece] * _powers(POLYNOMIAL_BASE, size)[:len(piece)], out=sums[1:])
        at = start[low:high] - base
        out[low:high] = (sums[end[low:high] - base] - sums[at]) * _powers(pow(POLYNOMIAL_BASE, -1, 2**64), size)[at]
        low = high
    return mix(out)


@dataclass
class Spans:
    """Spans of many texts: byte ranges, hashes, and the first span of each text."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """The index of the text that each span belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def split_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE,
                codes: np.ndarray = EXACT_CODES) -> Spans:
    """The maximal runs without separator bytes; runs never cross texts."""
    inside = ~separators[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    begins[offsets[:-1][filled]] = inside[offsets[:-1][filled]]
    ends[offsets[1:][filled] - 1] = inside[offsets[1:][filled] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Spans(start, end, hash_spans(data, start, end, codes), np.searchsorted(start, offsets))


def window_hashes(words: Spans, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``length`` words, and the first window of each
    text.  A text with fewer words has no window."""
    total = len(words.hash) - length + 1
    counts = np.maximum(words.counts - length + 1, 0)
    first = np.concatenate(([0], np.cumsum(counts)))
    if total <= 0 or not first[-1]:
        return np.zeros(0, dtype=np.uint64), first
    joined = np.zeros(total, dtype=np.uint64)
    for k in range(length):
        joined = joined * np.uint64(POLYNOMIAL_BASE) + words.hash[k:k + total]
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], counts)
    return mix(joined[at]), first


def sums_between(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive edges, zero where they are equal."""
    sums = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[edges])


class RollingHash:
    """Hashes of any substrings of ``data``, equal for equal bytes."""

    def __init__(self, data: np.ndarray, codes: np.ndarray) -> None:
        size = max(_SEGMENT, 1 << int(len(data)).bit_length()) + 1
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(codes[data] * _powers(POLYNOMIAL_BASE, size)[:len(data)], out=self.sums[1:])
        self.inverse = _powers(pow(POLYNOMIAL_BASE, -1, 2**64), size)

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[start + length] - self.sums[start]) * self.inverse[start])
