"""A training corpus from raw documents, stage by stage.

Each stage takes the documents that the one before it kept, and its decisions take
effect.  All but the last return the columns of ``documents``; the last adds the
pieces that a model is trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm import queries
from tickline.llm.benchmark_leaks import find_benchmark_leaks
from tickline.llm.near_duplicates import drop_near_duplicates
from tickline.llm.pieces import sample_pieces
from tickline.llm.pseudonyms import pseudonymize
from tickline.llm.quality_classifier import score_quality, train_quality_scorer
from tickline.llm.storage import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, does not reject."""
    scorer = train_quality_scorer(docs, queries.read_table(spark, folder, "labels"))
    return score_quality(docs, scorer).where("predicted = 1").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with 80 % of the five-word shingles in common."""
    return drop_near_duplicates(docs).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that give away no item of the benchmark."""
    found = find_benchmark_leaks(docs, queries.read_table(spark, folder, "benchmark"))
    return found.where("not leaked").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    changed = pseudonymize(docs, queries.pseudonym_key())
    return changed.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def cut_into_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a sampled segmentation."""
    return sample_pieces(docs, queries.tokenizer_file(queries.PIECE_MODEL))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("pieces", cut_into_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each result is stored before the next stage reads it."""
    docs = queries.read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
