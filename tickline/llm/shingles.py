"""Sets of word shingles and their SuperMinHash signatures.

SuperMinHash gives each element a random permutation of the signature's slots:
it competes for the first slot with a value in [0, 1), for the second with one in
[1, 2), and so on.  The ranks of one element depend on each other, which makes
the estimate of similar sets more even than independent hash functions do, and a
set is finished as soon as every slot holds a value of an earlier rank."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tickline.llm.words import FOLDED_CODES, mix, split_spans, text_buffer, window_hashes

_STEP = 0x9E3779B97F4A7C15
_EMPTY = np.uint64(2**64 - 1)
_ELEMENTS = 1 << 15


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted hashes, and where each set
    begins.  Letters A-Z count as lower case.  A text with fewer words than
    ``length`` has its whole sequence as one shingle, a text without words none."""
    words = split_spans(*text_buffer(texts), codes=FOLDED_CODES)
    windows, first = window_hashes(words, length)
    sets = [np.unique(windows[a:b]) if b > a else windows[a:b] for a, b in zip(first[:-1], first[1:])]
    for text in np.flatnonzero((words.counts > 0) & (words.counts < length)):
        whole = np.uint64(words.counts[text])
        for value in words.hash[words.first[text]:words.first[text + 1]]:
            whole = mix(np.array([whole]) + value)[0]
        sets[text] = np.array([whole])
    begin = np.concatenate(([0], np.cumsum([len(s) for s in sets], dtype=np.int64)))
    return np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64), begin


def signatures(hashes: np.ndarray, first: np.ndarray, slots: int) -> np.ndarray:
    """One row of ``slots`` values (at most 65,536) for each set.  The share of equal
    values estimates the similarity of two sets; empty sets have no values."""
    out = np.full((len(first) - 1, slots), _EMPTY, dtype=np.uint64)
    low = 0
    while low < len(out):
        high = max(low + 1, int(np.searchsorted(first, first[low] + _ELEMENTS, side="right")) - 1)
        _fill_signatures(hashes[first[low]:first[high]], np.diff(first[low:high + 1]), out[low:high])
        low = high
    return out


def _fill_signatures(hashes: np.ndarray, counts: np.ndarray, out: np.ndarray) -> None:
    slots = out.shape[1]
    owner = np.repeat(np.arange(len(counts)), counts)
    order = np.tile(np.arange(slots, dtype=np.uint8 if slots <= 256 else np.uint16), (len(hashes), 1))
    row, flat = np.arange(len(hashes)), out.reshape(-1)
    for rank in range(slots):
        if not len(row):
            return
        draw = mix(hashes[row] + np.uint64(_STEP * (rank + 1) % 2**64))
        swap = rank + ((draw & np.uint64(0xFFFFFF)) * np.uint64(slots - rank) >> np.uint64(24)).astype(np.int64)
        slot = order[row, swap]
        order[row, swap] = order[row, rank]
        np.minimum.at(flat, owner[row] * slots + slot, np.uint64(rank << 40) | draw >> np.uint64(24))
        open_sets = (out == _EMPTY).any(axis=1)
        row = row[open_sets[owner[row]]]


def band_hashes(signature: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each band of ``rows`` neighbouring slots; bands don't mix."""
    bands = signature.shape[1] // rows
    joined = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(signature), 1))
    for k in range(rows):
        joined = mix(joined * np.uint64(_STEP) + signature[:, k:bands * rows:rows])
    return joined
