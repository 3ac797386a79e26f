"""Language identification: accuracy on held-out documents, and odd texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickline.llm.language_id import _STRETCH, group_counts, identify_languages, train_language_model


def test_held_out_documents_get_their_language(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text", "lang")
    model = train_language_model(docs.where("doc_id % 3 <> 0"))
    found = identify_languages(docs.where("doc_id % 3 = 0"), model)
    right, score = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg("score")).first()
    assert right > 0.99 and 0.9 < score <= 1
    assert 0.01 < (model.weights != 0).mean() < 0.5  # the penalty leaves most weights at zero

    odd = spark.createDataFrame([(None, "x"), ("", "x"), ("12 -- !?", "x"), ("the whole thing", "x")], "text string, lang_pred string")
    rows = identify_languages(odd, model).collect()
    assert [r["lang_pred"] for r in rows[:3]] == ["und"] * 3 and [r["score"] for r in rows[:3]] == [0.0] * 3
    assert rows[3]["lang_pred"] in model.languages
    assert identify_languages(odd.limit(0), model).count() == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "words", None), (None, "words", "en"), (3, "...", "en")],
                                 "doc_id long, text string, lang string")
    for rows in (docs, docs.limit(0)):
        model = train_language_model(rows)
        assert {r["lang_pred"] for r in identify_languages(docs, model).collect()} == {"und"}


def test_long_texts_count_whole():
    text = "Añb 12, c" * (_STRETCH // 4)
    short = group_counts("Añb 12, c" * 1_000)
    assert (group_counts(text) > 0).sum() == (short > 0).sum()
    assert abs(group_counts(text).sum() / short.sum() / (_STRETCH // 4 / 1_000) - 1) < 0.01
