"""The additive quality model on held-out texts, and its tables against plain sums."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridescope.llm import additive_quality as aq
from ridescope.llm.queries import scored_documents

LABELS = "doc_id long, quality int"


@pytest.fixture(scope="module")
def labelled(words):
    """Made-up texts: plain prose is good; shouted, repeated and symbol-laden text is not."""
    draw = random.Random(5)
    docs, labels = [], []
    for doc_id in range(600):
        text = " ".join(draw.choice(words) for _ in range(draw.randint(20, 120)))
        kind = draw.choice(("good", "good", "loud", "same", "signs"))
        if kind == "loud":
            text = text.upper()
        elif kind == "same":
            text = " ".join([" ".join(text.split()[:4])] * 20)
        elif kind == "signs":
            text = text.replace(" ", "### ")
        docs.append((doc_id, text, "en", "a"))
        labels.append((doc_id, int(kind == "good")))
    return docs, labels


def test_held_out_texts_are_told_apart(spark, labelled):
    docs, labels = labelled
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")
    model = aq.fit_quality(table.where("doc_id < 400"), spark.createDataFrame(labels, LABELS))
    scores = {row["doc_id"]: row["score"] for row in aq.score_quality(table.where("doc_id >= 400"), model).collect()}
    right = [(scores[doc_id] >= 0.5) == bool(good) for doc_id, good in labels if doc_id in scores]
    assert len(right) == 200 and np.mean(right) > 0.97


def test_score_is_the_sum_of_its_table_entries():
    model = aq.AdditiveModel([np.array([1.0, 2.0]), np.array([5.0])], 0.25, {(0,): np.array([1.0, 2, 3]), (0, 1): np.arange(6.0).reshape(3, 2)})
    total = 0.25 + 3 + 4
    assert model.score(np.array([[2.0, 4.0]])) == pytest.approx([1 / (1 + np.exp(-total))])


def test_tree_splits_where_the_slope_changes():
    values, _ = aq.shallow_tree(np.array([5.0, 5, -9, -9]), np.full(4, 10.0), 1)
    assert values.tolist() == pytest.approx([10 / 22, 10 / 22, -18 / 22, -18 / 22])
    values, _ = aq.shallow_tree(np.array([[9.0, -9], [-9, 9.5]]), np.full((2, 2), 10.0), 2)
    assert (np.sign(values) == [[1, -1], [-1, 1]]).all()


def test_odd_texts_and_labels(spark, labelled, odd_docs):
    docs, labels = labelled
    table = spark.createDataFrame(docs, odd_docs.schema).union(odd_docs)
    odd = [(None, 1), (3, None), (12, 1), (12, 1), (99_999, 0)]
    model = aq.fit_quality(table, spark.createDataFrame(labels + odd, LABELS))
    rows = odd_docs.withColumn("score", F.lit("old")).withColumn("y", F.lit(1))
    found = aq.score_quality(rows, model).collect()
    assert len(found) == odd_docs.count() and all(0 <= row["score"] <= 1 for row in found)
    assert len({row["score"] for row in found if row["doc_id"] in (1, 2, 3)}) == 1


def test_nothing_to_learn_from(spark, no_docs, odd_docs):
    model = aq.fit_quality(no_docs, spark.createDataFrame([], LABELS))
    assert {row["score"] for row in aq.score_quality(odd_docs, model).collect()} == {0.5}
    assert aq.score_quality(no_docs, model).count() == 0


def test_query_on_whole_tables(spark, sf01):
    found = {row["doc_id"]: row for row in scored_documents(spark, sf01).collect()}
    assert len(found) == spark.read.parquet(f"{sf01}/documents.parquet").count()
    labels = spark.read.parquet(f"{sf01}/labels.parquet").collect()
    right = [found[r["doc_id"]]["predicted"] == r["quality"] for r in labels if found[r["doc_id"]]["held_out"]]
    assert right and np.mean(right) > 0.95
