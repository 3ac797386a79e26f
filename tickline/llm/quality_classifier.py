"""A quality score by attention-based multiple-instance learning.

A document is a bag of passages of which only the bag has a label.  Every
passage becomes a vector of how it is written (kinds of characters, lengths,
repetition) and passes a small learned encoder.  Gated attention weighs the
passages of a document, and the weighted sum gives the score, so one passage of
junk can decide over a long text without labels for single passages.

Training reads a bounded sample of labelled documents (TRAINING_DOCUMENTS) and
fits a few thousand weights; scoring reads every document whole."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, IntegerType, StructField, StructType

from tickline.llm.rows import with_text_columns
from tickline.llm.words import mix, split_spans, text_buffer, window_hashes

TRAINING_DOCUMENTS = 3_000
PASSAGE_WORDS = 100
THRESHOLD = 0.3

_BYTE_KINDS = (
    bytes(range(ord("A"), ord("Z") + 1)), bytes(range(ord("a"), ord("z") + 1)), b"0123456789", bytes(range(0xC0, 256)),
    b"\n", b".", b",", b"!", b"?", b"#", b"*", b"$", b"%", b"&", b"|", b"<>", b"=_+/\\~^`", b"\"'()[]{}-:;")
_KIND_OF_BYTE = np.full(256, len(_BYTE_KINDS), dtype=np.int64)
for _number, _kind in enumerate(_BYTE_KINDS):
    _KIND_OF_BYTE[list(_kind)] = _number
# kinds of bytes; word length, length spread, echoes, distinct words, repeated 3-word windows, words in the passage
FEATURES = len(_BYTE_KINDS) + 6


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One row of features for each passage, and the first passage of each text.
    A text without words has one passage of zeros."""
    data, offsets = text_buffer(texts)
    words = split_spans(data, offsets)
    passages = np.maximum(1, -(-words.counts // PASSAGE_WORDS))
    first = np.concatenate(([0], np.cumsum(passages)))
    number = np.arange(first[-1]) - np.repeat(first[:-1], passages)
    begin = np.repeat(words.first[:-1], passages) + number * PASSAGE_WORDS
    stop = np.minimum(begin + PASSAGE_WORDS, np.repeat(words.first[1:], passages))
    size = stop - begin
    out = np.zeros((len(size), FEATURES), dtype=np.float32)
    if not len(words.hash):
        return out, first

    def between(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return sums[high] - sums[low]

    # bytes from the first word of a passage up to the next passage, white space behind it included
    filled = np.flatnonzero(size)
    edges = np.append(words.start[begin[filled]], len(data))
    kinds = len(_BYTE_KINDS) + 1
    owner = np.repeat(filled * kinds, np.diff(edges))
    found = np.bincount(owner + _KIND_OF_BYTE[data[edges[0]:]], minlength=len(size) * kinds).reshape(-1, kinds)
    length = words.end - words.start
    solid = np.maximum(between(length, begin, stop), 1)
    out[:, :kinds - 1] = np.sqrt(found[:, :-1] / solid[:, None])
    many = np.maximum(size, 1)
    at = len(_BYTE_KINDS)
    mean = between(length, begin, stop) / many
    out[:, at] = mean / 10
    out[:, at + 1] = np.sqrt(np.maximum(between(length * length, begin, stop) / many - mean * mean, 0)) / 10
    passage = np.repeat(np.arange(len(size)), size)
    echo = np.concatenate(([False], (words.hash[1:] == words.hash[:-1]) & (passage[1:] == passage[:-1])))
    out[:, at + 2] = np.sqrt(between(echo, begin, stop) / many)
    keys = np.sort(mix(words.hash ^ mix(passage.astype(np.uint64))) >> np.uint64(24) | passage.astype(np.uint64) << np.uint64(40))
    distinct = np.bincount((keys[np.concatenate(([True], keys[1:] != keys[:-1]))] >> np.uint64(40)).astype(np.int64),
                           minlength=len(size))
    out[:, at + 3] = distinct / many
    out[:, at + 4] = np.sqrt(_repeated_windows(words, begin, stop) / many)
    out[:, at + 5] = np.log1p(size) / np.log1p(PASSAGE_WORDS)
    return out, first


def _repeated_windows(words, begin: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """How many 3-word windows that start in each passage occur again in their document."""
    hashes, first = window_hashes(words, 3)
    again = np.zeros(len(words.hash) + 1, dtype=np.int64)
    if len(hashes):
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        keys = mix(hashes ^ mix(owner.astype(np.uint64) + np.uint64(1)))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        at = np.arange(len(hashes)) + np.repeat(words.first[:-1] - first[:-1], np.diff(first))
        again[at[order[1:][same]]] = again[at[order[:-1][same]]] = 1
    sums = np.concatenate(([0], np.cumsum(again)))
    return sums[stop] - sums[begin]


@dataclass
class AttentionScorer:
    """Encoder, gated attention and output weights, with the scale of the features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def score(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The probability of good quality of each document."""
        return _forward((features - self.mean) / self.scale, first, self.weights)["score"]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _forward(x: np.ndarray, first: np.ndarray, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    counts = np.diff(first)
    h = np.tanh(x @ w["encode"] + w["encode_bias"])
    tanh, gate = np.tanh(h @ w["attend"]), _sigmoid(h @ w["gate"])
    raw = (tanh * gate) @ w["weigh"]
    a = np.exp(raw - np.repeat(np.maximum.reduceat(raw, first[:-1]), counts))
    a /= np.repeat(np.add.reduceat(a, first[:-1]), counts)
    z = np.add.reduceat(a[:, None] * h, first[:-1], axis=0)
    return {"h": h, "tanh": tanh, "gate": gate, "a": a, "z": z, "score": _sigmoid(z @ w["out"] + w["bias"])}


def _gradients(x: np.ndarray, first: np.ndarray, y: np.ndarray, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Of the mean log loss."""
    f, counts = _forward(x, first, w), np.diff(first)
    error = (f["score"] - y) / len(y)
    dz = np.repeat(error, counts)[:, None] * w["out"]
    da = (dz * f["h"]).sum(1)
    draw = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, first[:-1]), counts))
    both = draw[:, None] * w["weigh"]
    dtanh, dgate = both * f["gate"] * (1 - f["tanh"] ** 2), both * f["tanh"] * f["gate"] * (1 - f["gate"])
    dh = (f["a"][:, None] * dz + dtanh @ w["attend"].T + dgate @ w["gate"].T) * (1 - f["h"] ** 2)
    return {"encode": x.T @ dh, "encode_bias": dh.sum(0), "attend": f["h"].T @ dtanh, "gate": f["h"].T @ dgate,
            "weigh": (f["tanh"] * f["gate"]).T @ draw, "out": f["z"].T @ error, "bias": error.sum(keepdims=True)}


def fit_scorer(bags: list[np.ndarray], labels: np.ndarray, steps: int = 200, width: int = 24, seed: int = 7) -> AttentionScorer:
    """Fits the weights with Adam on bags of passage features and their labels."""
    x = np.concatenate(bags).astype(np.float64)
    first = np.concatenate(([0], np.cumsum([len(b) for b in bags])))
    mean, scale = x.mean(0), x.std(0) + 0.05
    x, y = (x - mean) / scale, labels.astype(np.float64)
    draw = np.random.default_rng(seed)
    shapes = {"encode": (x.shape[1], width), "encode_bias": (width,), "attend": (width, 12), "gate": (width, 12),
              "weigh": (12,), "out": (width,), "bias": (1,)}
    w = {k: draw.normal(0, 0 if "bias" in k else shape[0] ** -0.5, shape) for k, shape in shapes.items()}
    m, v = ({k: np.zeros_like(p) for k, p in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        for k, g in _gradients(x, first, y, w).items():
            g = g + 1e-4 * w[k]
            m[k] = 0.9 * m[k] + 0.1 * g
            v[k] = 0.99 * v[k] + 0.01 * g * g
            w[k] = w[k] - 0.02 * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8)
    return AttentionScorer(mean, scale, w)


def train_quality_scorer(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                         label: str = "quality") -> AttentionScorer:
    """A scorer from ``labels`` (``key`` and 0 or 1; null labels don't count, a
    key labelled both ways counts by its higher label).  At most
    TRAINING_DOCUMENTS labelled keys are used, picked by a hash of the key."""
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("_key"))
    picked = known.agg(F.max(label).cast("int").alias("_label")).orderBy(F.xxhash64("_key"), "_key").limit(TRAINING_DOCUMENTS)
    # the picked keys are bounded by TRAINING_DOCUMENTS
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(picked), "_key")

    def compute(texts: pa.Array, _: pa.RecordBatch) -> list[pa.Array]:
        features, first = passage_features(texts)
        flat = pa.array(features.ravel())
        return [pa.ListArray.from_arrays(pa.array((first * FEATURES).astype(np.int32)), flat)]

    fields = StructType([StructField("_features", ArrayType(FloatType()))])
    found = with_text_columns(rows, "_text", fields, compute).select("_key", "_label", "_features").toArrow()
    found = found.sort_by("_key")
    bags = [np.asarray(x.values, dtype=np.float32).reshape(-1, FEATURES) for x in found["_features"]]
    y = found["_label"].to_numpy()
    if not len(y) or y.min() == y.max():  # nothing to tell apart: one score for all
        bias = np.array([0.0 if not len(y) else 6.0 * (2 * y[0] - 1)])
        blank = {"encode": np.zeros((FEATURES, 1)), "encode_bias": np.zeros(1), "attend": np.zeros((1, 1)),
                 "gate": np.zeros((1, 1)), "weigh": np.zeros(1), "out": np.zeros(1), "bias": bias}
        return AttentionScorer(np.zeros(FEATURES), np.ones(FEATURES), blank)
    return fit_scorer(bags, y)


def score_quality(docs: DataFrame, scorer: AttentionScorer, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from THRESHOLD)."""
    fields = StructType([StructField("score", DoubleType()), StructField("predicted", IntegerType())])

    def compute(texts: pa.Array, _: pa.RecordBatch) -> list[pa.Array]:
        scores = scorer.score(*passage_features(texts))
        return [pa.array(scores, pa.float64()), pa.array((scores >= THRESHOLD).astype(np.int32))]

    return with_text_columns(docs, text, fields, compute)
