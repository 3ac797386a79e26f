"""Sampled segmentations of texts into the pieces of a SentencePiece model.

All ways to cut a word into pieces form a lattice over its bytes.  Forward
filtering sums the weight of every path to each byte; backward sampling then
draws a path from the end, piece by piece, with the right probability.  The
random numbers are a function of the row's key, the place in the text and the
step, so a row gets the same pieces in any partition and after any retry.

Decoding is lossless: pieces are byte strings, and bytes without a piece of
their own use the byte pieces of the model."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from tickline.llm.rows import with_text_columns
from tickline.llm.words import EXACT_CODES, POLYNOMIAL_BASE, hash_spans, mix, text_buffer

# Log weight of a byte piece: so low that only characters without a piece use them.
_BYTE_WEIGHT = -40.0
_TABLE_BITS = 22


class PieceLattice:
    """The pieces of a model (its file as bytes) and the sampler over them.

    Models of merges score pieces by rank; their weight is taken as inverse to
    the rank, as word frequencies are.  ``sharpness`` above 1 prefers likely
    segmentations more strongly, 0 draws all alike."""

    def __init__(self, model: bytes, sharpness: float = 1.0) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        count = processor.vocab_size()
        self.bytes: list[bytes] = []
        weights = np.full(count, -np.inf)
        scores = np.array([processor.get_score(i) for i in range(count)])
        ranked = scores.min() < -100  # log probabilities of a unigram model are above that
        for i in range(count):
            if processor.is_byte(i):
                self.bytes.append(bytes([int(processor.id_to_piece(i)[3:-1], 16)]))
                weights[i] = _BYTE_WEIGHT
            elif processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i):
                self.bytes.append(b"")
            else:
                self.bytes.append(processor.id_to_piece(i).replace("▁", " ").encode())
                weights[i] = sharpness * (-np.log(10 + min(-scores[i], count)) if ranked else scores[i])
        usable = [i for i in range(count) if self.bytes[i]]
        usable.sort(key=lambda i: (self.bytes[i], -weights[i]))  # a piece before the byte piece of the same byte
        usable = [i for n, i in enumerate(usable) if not n or self.bytes[usable[n - 1]] != self.bytes[i]]
        self.weights, self.lengths = weights, sorted({len(self.bytes[i]) for i in usable})
        data = np.frombuffer(b"".join(self.bytes[i] for i in usable), dtype=np.uint8)
        ends = np.cumsum([len(self.bytes[i]) for i in usable])
        hashes = hash_spans(data, np.concatenate(([0], ends[:-1])), ends, EXACT_CODES)
        # two tables by different bits of the hash; what collides in the first is in the second
        self.keys = np.zeros(count + 1, dtype=np.uint64)
        self.tables = [np.full(1 << _TABLE_BITS, count, dtype=np.int32) for _ in range(3)]
        for piece, key in zip(usable, hashes.tolist()):
            self.keys[piece] = key
            free = next(n for n in range(3) if self.tables[n][self._slot(key, n)] == count)
            self.tables[free][self._slot(key, free)] = piece

        # marks what any piece begins with; longer pieces are sought only from there
        self.begins = np.zeros(1 << _TABLE_BITS, dtype=bool)
        heads = sorted({self.bytes[i][:n] for i in usable for n in range(1, len(self.bytes[i]) + 1)})
        ends = np.cumsum([len(h) for h in heads])
        hashes = hash_spans(np.frombuffer(b"".join(heads), dtype=np.uint8), np.concatenate(([0], ends[:-1])), ends, EXACT_CODES)
        self.begins[self._slot(hashes, 0)] = True

    @staticmethod
    def _slot(key, number: int):
        if isinstance(key, int):
            return key >> (21 * number) & ((1 << _TABLE_BITS) - 1)
        return (key >> np.uint64(21 * number) & np.uint64((1 << _TABLE_BITS) - 1)).astype(np.int64)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The piece with each hash, or the number of pieces."""
        none = len(self.keys) - 1
        found = self.tables[0][self._slot(hashes, 0)]
        found[self.keys[found] != hashes] = none
        for number in (1, 2):
            missing = np.flatnonzero(found == none)
            other = self.tables[number][self._slot(hashes[missing], number)]
            hit = (other != none) & (self.keys[other] == hashes[missing])
            found[missing[hit]] = other[hit]
        return found

    def _edges(self, data: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces in the chunks: start, length and piece.  ``left`` counts the
        bytes from each byte to the end of its chunk."""
        starts, lengths, pieces = [], [], []
        place = np.flatnonzero(left)
        sums, power, codes = np.zeros(len(place), dtype=np.uint64), 1, EXACT_CODES[data]
        for length in range(1, self.lengths[-1] + 1):  # the sums are those of hash_spans, grown byte by byte
            fits = left[place] >= length
            if not fits.all():
                place, sums = place[fits], sums[fits]
            if not len(place):
                break
            sums += codes[place + (length - 1)] * np.uint64(power)
            power = power * POLYNOMIAL_BASE % 2**64
            hashes = mix(sums)
            begun = np.flatnonzero(self.begins[self._slot(hashes, 0)])
            place, sums, hashes = place[begun], sums[begun], hashes[begun]
            if length in self.lengths:
                found = self._find(hashes)
                hit = np.flatnonzero(found < len(self.keys) - 1)
                starts.append(place[hit])
                lengths.append(np.full(len(hit), length))
                pieces.append(found[hit])
        return np.concatenate(starts), np.concatenate(lengths), np.concatenate(pieces)

    def sample(self, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in order, and where each text's begin."""
        filled = np.flatnonzero(np.diff(offsets))
        if not len(filled):
            return np.zeros(0, dtype=np.int32), np.zeros(len(offsets), dtype=np.int64)
        data = np.insert(data, offsets[filled], ord(" "))  # the space that stands before each text
        offsets = offsets + np.concatenate(([0], np.cumsum(np.diff(offsets) > 0)))
        space = data == ord(" ")
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        cut[offsets[:-1][filled]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))
        _, where, chunk = np.unique(hash_spans(data, start, end, EXACT_CODES), return_index=True, return_inverse=True)
        # the distinct chunks, one after another; node k of the lattice is the end of byte k - 1
        size = (end - start)[where]
        base = np.concatenate(([0], np.cumsum(size + 1)))
        inner = np.arange(base[-1]) - np.repeat(base[:-1], size + 1)
        left = np.repeat(size, size + 1) - inner
        own = data[np.minimum(np.repeat(start[where], size + 1) + inner, len(data) - 1)]
        begin, length, piece = self._edges(own, left)
        goal = begin + length
        order = np.argsort(inner[goal] * len(inner) + goal, kind="stable")  # by length within a node
        begin, goal, piece = begin[order], goal[order], piece[order]
        total = np.full(len(inner), -np.inf)
        total[base[:-1]] = 0.0
        weight = self.weights[piece]
        chance = np.empty(len(goal))
        depth = np.searchsorted(inner[goal], np.arange(1, int(size.max()) + 2))
        for low, high in zip(depth[:-1], depth[1:]):
            paths = total[begin[low:high]] + weight[low:high]
            first = np.flatnonzero(np.diff(goal[low:high], prepend=-1))
            most = np.maximum.reduceat(paths, first)
            many = np.diff(np.append(first, high - low))
            share = np.exp(paths - np.repeat(most, many))
            added = np.add.reduceat(share, first)
            total[goal[low:high][first]] = most + np.log(added)
            chance[low:high] = share / np.repeat(added, many)
        # the edges into a node lie together
        first = np.flatnonzero(np.diff(goal, prepend=-1))
        low, high = np.zeros(len(inner), dtype=np.int64), np.zeros(len(inner), dtype=np.int64)
        low[goal[first]], high[goal[first]] = first, np.append(first[1:], len(goal)) - 1
        text = np.searchsorted(offsets, start, side="right") - 1
        place = (np.arange(len(start)) - np.searchsorted(start, offsets)[text]).astype(np.uint64)
        key = mix(seeds.astype(np.uint64)[text] ^ mix(place))
        node, active = base[chunk] + size[chunk], np.arange(len(start))
        steps = []
        while len(active):
            key[active] = mix(key[active] + np.uint64(0x9E3779B97F4A7C15))
            uniform = (key[active] >> np.uint64(11)).astype(np.float64) * 2.0**-53
            edge, last = low[node], high[node]
            beyond = np.flatnonzero((uniform > chance[edge]) & (edge < last))
            while len(beyond):
                uniform[beyond] -= chance[edge[beyond]]
                edge[beyond] += 1
                beyond = beyond[(uniform[beyond] > chance[edge[beyond]]) & (edge[beyond] < last[beyond])]
            steps.append((active, piece[edge]))
            node = begin[edge]
            more = inner[node] > 0
            active, node = active[more], node[more]
        count = np.zeros(len(start), dtype=np.int64)
        for which, _ in steps:
            count[which] += 1
        ends = np.cumsum(count)
        out = np.empty(ends[-1], dtype=np.int32)
        for step, (which, drawn) in enumerate(steps, 1):
            out[ends[which] - step] = drawn
        return out, np.concatenate(([0], ends))[np.searchsorted(start, offsets)]

    def decode(self, ids: list[int]) -> str:
        """The text that was cut into these pieces."""
        return b"".join([self.bytes[i] for i in ids])[1:].decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def _lattice(model: bytes, sharpness: float) -> PieceLattice:
    return PieceLattice(model, sharpness)


def sample_pieces(docs: DataFrame, model: bytes, key: str | Column = "doc_id", text: str = "text", seed: int = 0,
                  sharpness: float = 1.0) -> DataFrame:
    """``docs`` with ``pieces``, the ids of a sampled segmentation (an empty text has
    none), ``n_pieces``, and ``lossless``, whether they decode to the very text.
    Rows with the same key and text get the same pieces."""
    seeded = docs.withColumn("_seed", F.xxhash64(F.lit(seed), key))
    fields = StructType([StructField("pieces", ArrayType(IntegerType())), StructField("n_pieces", IntegerType()),
                         StructField("lossless", BooleanType())])

    def compute(texts: pa.Array, rows: pa.RecordBatch) -> list[pa.Array]:
        lattice = _lattice(model, sharpness)
        ids, first = lattice.sample(*text_buffer(texts), rows.column("_seed").to_numpy(zero_copy_only=False))
        flat, edges = ids.tolist(), first.tolist()
        same = [lattice.decode(flat[a:b]) == t for a, b, t in zip(edges, edges[1:], texts.to_pylist())]
        first = first.astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(first), pa.array(ids)), pa.array(np.diff(first)), pa.array(same, pa.bool_())]

    return with_text_columns(seeded, text, fields, compute).drop("_seed")


def decode_pieces(rows: DataFrame, model: bytes, pieces: str = "pieces", into: str = "decoded") -> DataFrame:
    """``rows`` with the text that each list of pieces stands for; null without a list."""
    @F.pandas_udf("string")
    def decode(lists: pd.Series) -> pd.Series:
        lattice = _lattice(model, 1.0)
        return lists.map(lambda ids: None if ids is None else lattice.decode(ids))

    return rows.withColumn(into, decode(pieces))
