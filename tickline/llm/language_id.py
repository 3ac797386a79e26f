"""The language of a text, told by its groups of one to three characters.

Every text becomes a TF-IDF vector of hashed character groups, and a sparse
multinomial logistic regression turns it into a probability for each language.
Its weights are learned with the follow-the-regularised-leader rule, whose
elastic-net penalty leaves most of them at zero, and a temperature fitted on
documents set aside makes the probabilities honest.

Document frequencies count all learnable documents.  The weights are fitted on
at most TRAINING_DOCUMENTS of each language, picked by a hash of the key;
languages are expected to be few, as every one has its own weights."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, IntegerType, StringType, StructField, StructType

from tickline.llm.rows import with_text_columns
from tickline.llm.words import POLYNOMIAL_BASE

TRAINING_DOCUMENTS = 1_000  # of each language
LONGEST_GROUP = 3
BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
UNDETERMINED = "und"
_STRETCH = 1 << 20  # characters handled at once; groups that cross its end are counted as well


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def group_counts(text: str) -> np.ndarray | None:
    """How often the character groups of each bucket occur; None without any letter.
    Case does not count, and whatever stands between letters counts as one space."""
    counts, found = np.zeros(BUCKETS, dtype=np.int64), False
    for low in range(0, len(text), _STRETCH):
        piece = text[low:low + _STRETCH + LONGEST_GROUP - 1].lower()
        codes = np.frombuffer(piece.encode("utf-32-le"), dtype=np.uint32)
        letter = _letters()[codes]
        found |= bool(letter.any())
        kept = letter | np.concatenate(([True], letter[:-1]))
        starts = int(np.count_nonzero(kept[:_STRETCH]))
        codes = np.where(letter, codes, 32)[kept].astype(np.uint64)
        joined = np.zeros(len(codes), dtype=np.uint64)
        for size in range(LONGEST_GROUP):
            joined = (joined[:len(codes) - size] + codes[size:] + np.uint64(1)) * np.uint64(POLYNOMIAL_BASE)
            counts += np.bincount((joined[:starts] >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), minlength=BUCKETS)
    return counts if found else None


@dataclass
class LanguageModel:
    """Weights per bucket and language, rarity of the buckets, and the temperature."""

    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float

    def guess(self, text: str) -> tuple[str, float]:
        """The likeliest language and its probability."""
        counts = group_counts(text) if self.languages else None
        if counts is None:
            return UNDETERMINED, 0.0
        bucket, value = weigh_groups(counts, self.rarity)
        chances = _softmax(value @ self.weights[bucket] / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def weigh_groups(counts: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The TF-IDF vector of a text, of length one: its buckets and their values.
    The bucket behind the last one is always on and stands for how common a language is."""
    bucket = np.flatnonzero(counts)
    value = (1 + np.log(counts[bucket])) * rarity[bucket]
    value /= max(float(np.sqrt(value @ value)), 1e-12)
    return np.append(bucket, BUCKETS), np.append(value, 0.1)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def fit_weights(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, languages: int, passes: int = 4,
                rate: float = 0.5, sparse: float = 0.02, even: float = 0.01) -> np.ndarray:
    """Follow the regularised leader: every coordinate has its own falling rate;
    ``sparse`` and ``even`` are the penalties on absolute and squared weights."""
    lead, squares = (np.zeros((BUCKETS + 1, languages)) for _ in range(2))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - sparse, 0) / ((1 + np.sqrt(n)) / rate + even)

    draw = np.random.default_rng(11)
    for _ in range(passes):
        for at in draw.permutation(len(rows)):
            bucket, value = rows[at]
            z, n = lead[bucket], squares[bucket]
            w = weights(z, n)
            error = _softmax(value @ w)
            error[labels[at]] -= 1
            gradient = value[:, None] * error
            after = n + gradient * gradient
            lead[bucket] = z + gradient - (np.sqrt(after) - np.sqrt(n)) / rate * w
            squares[bucket] = after
    return weights(lead, squares)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the true languages are likeliest.  One label
    in len(labels) + 2 is taken to be wrong, or else scores without error would count as certain."""
    choices, wrong = np.geomspace(0.02, 20, 140), 1 / (len(labels) + 2)
    target = np.full(scores.shape, wrong / max(scores.shape[1] - 1, 1))
    target[np.arange(len(labels)), labels] = 1 - wrong
    loss = [-(target * np.log(_softmax(scores / t) + 1e-12)).sum() for t in choices]
    return float(choices[int(np.argmin(loss))])


def _document_frequencies(docs: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """How many documents have each bucket, and how many have letters at all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having = np.zeros(BUCKETS + 1, dtype=np.int64)
        for batch in batches:
            for value in pc.fill_null(batch.column(0), ""):
                counts = group_counts(value.as_py())
                if counts is not None:
                    having[:-1] += counts > 0
                    having[-1] += 1
        bucket = np.flatnonzero(having)
        yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(having[bucket])], names=["bucket", "documents"])

    summed = docs.select(text).mapInArrow(count, "bucket long, documents long").groupBy("bucket").agg(F.sum("documents"))
    having = np.zeros(BUCKETS + 1, dtype=np.int64)
    for bucket, documents in summed.collect():  # BUCKETS + 1 rows at most
        having[bucket] = documents
    return having[:-1], int(having[-1])


def train_language_model(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """A model from documents of known language.  Rows without a language, a key or
    any letter teach nothing; a table without others gives a model that leaves all texts undetermined."""
    known = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"), F.col(lang).alias("_lang")).dropna()
    having, total = _document_frequencies(known, "_text")
    rarity = np.log((1 + total) / (1 + having)) + 1

    # only so many keys with the smallest hashes take part in the choice, however common the language
    place = F.xxhash64("_key")
    likely = known.groupBy("_lang").agg(F.expr(f"8 * {TRAINING_DOCUMENTS} / count(*) - 1").alias("_share"))
    keys = known.select("_key", "_lang").join(F.broadcast(likely), "_lang").where(place / F.lit(2.0**63) <= F.col("_share"))
    order = Window.partitionBy("_lang").orderBy(place, "_key")
    picked = keys.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= TRAINING_DOCUMENTS)
    # the picked keys are bounded by TRAINING_DOCUMENTS for each language
    rows = known.join(F.broadcast(picked.select("_key", "_lang").distinct()), ["_key", "_lang"])

    def compute(texts: pa.Array, _: pa.RecordBatch) -> list[pa.Array]:
        made = [None if counts is None else weigh_groups(counts, rarity) for counts in map(group_counts, texts.to_pylist())]
        return [pa.array([None if m is None else m[part] for m in made], kind)
                for part, kind in ((0, pa.list_(pa.int32())), (1, pa.list_(pa.float32())))]

    fields = StructType([StructField("_bucket", ArrayType(IntegerType())), StructField("_value", ArrayType(FloatType()))])
    found = with_text_columns(rows, "_text", fields, compute).select("_key", "_lang", "_bucket", "_value").dropna()
    table = found.toArrow().sort_by([("_key", "ascending"), ("_lang", "ascending")])
    languages = sorted(set(table["_lang"].to_pylist()))
    if not languages:
        return LanguageModel([], rarity, np.zeros((BUCKETS + 1, 0)), 1.0)
    labels = np.array([languages.index(x) for x in table["_lang"].to_pylist()])
    vectors = [(np.asarray(b.values), np.asarray(v.values, dtype=np.float64)) for b, v in zip(table["_bucket"], table["_value"])]

    aside = np.arange(len(labels)) % 5 == 0
    learned = np.flatnonzero(~aside) if len(labels) >= 50 else np.arange(len(labels))
    weights = fit_weights([vectors[i] for i in learned], labels[learned], len(languages))
    scores = np.array([vectors[i][1] @ weights[vectors[i][0]] for i in np.flatnonzero(aside)])
    return LanguageModel(languages, rarity, weights, fit_temperature(scores, labels[aside]))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language.
    A text that is null or has no letter is undetermined, with a score of 0."""
    fields = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def compute(texts: pa.Array, _: pa.RecordBatch) -> list[pa.Array]:
        guesses = [model.guess(value) for value in texts.to_pylist()]
        return [pa.array([g[0] for g in guesses], pa.string()), pa.array([g[1] for g in guesses], pa.float64())]

    return with_text_columns(docs, text, fields, compute)
