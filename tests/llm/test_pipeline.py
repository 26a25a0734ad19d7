import pytest

import corpus_pipeline
from tests.llm.conftest import DOCS


@pytest.fixture
def folder(spark, words, tmp_path):
    text = " ".join(words[:200])
    rows = [(1, text, "en", "a"), (2, text.replace(words[5], "new", 1), "en", "a"), (3, "12 34", "en", "a"), (4, None, None, None)]
    rows += [(10 + k, " ".join(words[200 + 20 * k : 220 + 20 * k]), "en", "b") for k in range(30)]
    spark.createDataFrame(rows, DOCS).selectExpr("*", "length(text) as n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_stages_keep_columns_and_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        docs = after.checkpoint()
        ids[name] = {r["doc_id"] for r in docs.collect()}
    assert ids["language"] == {1, 2, *range(10, 40)}
    assert ids["near-duplicates"] == {1, *range(10, 40)}
    result = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in result.collect()} == ids["mixture"]
    assert result.where("not round_trip").count() == 0


def test_language_stage_drops_unlearned_scripts_and_keeps_short_texts(spark, sf01):
    """The added texts and their numbers are made up for the test."""
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text", "lang", "source")
    texts = ["это написано другими буквами", "これは別の文字で書かれています", "The house is old.", "and the", "Das ist nicht gut."]
    texts.append("The order 4397110767823743 and 102938475610 of the 53121559072 is in.")
    added = spark.createDataFrame([(-1 - k, text, None, "a") for k, text in enumerate(texts)], DOCS)
    kept = corpus_pipeline.known_language(spark, docs.union(added), sf01)
    assert {r["doc_id"] for r in kept.where("doc_id < 0").collect()} == {-3, -4, -5, -6}


def test_one_row_of_each_class_with_or_without_ids(spark, words):
    a, b, c, d = (" ".join(words[k : k + 100]) for k in (0, 100, 200, 300))
    near = a.replace(words[5], "new", 1)
    rows = [(1, a), (1, a), (2, near), (None, near), (None, b), (None, b), (3, c), (3, d), (3, d)]
    docs = spark.createDataFrame([(k, text, "en", "a") for k, text in rows], DOCS)
    kept = corpus_pipeline.one_of_each_class(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == sorted([(a, 1), (b, None), (c, 3), (d, 3)])


def test_documents_without_ids_are_drawn_one_by_one(spark):
    rows = [(None, f"text {k}", "en", "a" if k < 40 else "b") for k in range(440)]
    drawn = corpus_pipeline.mixed(spark, spark.createDataFrame(rows, DOCS), "")
    times = {r["text"]: r["count"] for r in drawn.where("source = 'b'").groupBy("text").count().collect()}
    assert 100 < len(times) < 400 and len(set(times.values())) > 1
