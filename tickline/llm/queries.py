"""The operators over exported tables (``<folder>/<table>.parquet``), with production parameters."""

from __future__ import annotations

import os
import secrets
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm import (benchmark_leaks, language_id, near_duplicates, page_text, pieces, pseudonyms, quality_classifier,
                          quality_rules, repeated_passages, token_counts)

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
PSEUDONYM_KEY_VARIABLE = "PSEUDONYM_KEY"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def _passing_key() -> str:
    return secrets.token_hex(32)


def pseudonym_key() -> str:
    """The secret of the pseudonyms: the variable PSEUDONYM_KEY.  Without it a random
    key is drawn, so that equal values stay linked within this session only."""
    return os.environ.get(PSEUDONYM_KEY_VARIABLE) or _passing_key()


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 2,048."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_file(WORD_TOKENIZER).decode()).drop("text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document; a fifth of the labels, by a checksum of
    the id, is held out for measuring it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, folder, "labels").select("doc_id", "quality").where(~held_out)
    scorer = quality_classifier.train_quality_scorer(docs, labels)
    scored = quality_classifier.score_quality(docs.withColumn("held_out", F.coalesce(held_out, F.lit(False))), scorer)
    return scored.select("doc_id", "held_out", "score", "predicted")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal documents: 85 % of their three-word shingles in common."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates.group_near_duplicates(docs, shingle_words=3, similarity=0.85)


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, pseudonym_key())


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document, and whether it decodes to the text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pieces.sample_pieces(docs, tokenizer_file(PIECE_MODEL)).drop("text")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return page_text.extract_page_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality_rules.apply_quality_rules(docs).drop("text")


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes and more
    that a document with a smaller id also holds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeated_passages(docs, length=50)


def document_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The test items that each document gives away."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return benchmark_leaks.find_benchmark_leaks(docs, read_table(spark, folder, "benchmark")).drop("text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of them, by a checksum of the id, is
    held out from learning for measuring it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language_id.train_language_model(docs.where(~held_out))
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    return language_id.identify_languages(rows, model).drop("text")
