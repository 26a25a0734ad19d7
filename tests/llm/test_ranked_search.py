"""Ranked search against a plain score of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ridescope.llm import ranked_search as rs
from ridescope.llm.queries import documents_for_items

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string"


def plain_terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(str.maketrans(rs.UPPER, rs.LOWER)))


def plain_search(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    """Every document's score for every item, by the definition."""
    counted = [(doc_id, Counter(plain_terms(text))) for doc_id, text in docs]
    n_docs = sum(1 for _, c in counted if c)
    n_words = sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counted:
            size = 50 + (50 * c.total() * n_docs) // n_words
            score = 0
            for term in set(plain_terms(text)):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                score += weight * ((1_000_000_000 * c[term]) // (1000 * c[term] + 20 * size))
            if score and doc_id is not None:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def tables(words):
    """Texts with common and rare words, marks, capitals, ties and repeated rows."""
    draw = random.Random(3)
    docs = []
    for doc_id in range(300):
        picked = [words[int(draw.random() ** 3 * 400)] for _ in range(draw.choice((3, 20, 80)))]
        docs.append((doc_id, ", ".join(w.title() if draw.random() < 0.2 else w for w in picked)))
    docs += [(d + 1000, docs[d][1]) for d in range(20)] + docs[:5]
    docs += [(2000, None), (2001, ""), (2002, "--- !!"), (2003, "Ünder İx 日本 ünder"), (None, words[0]), (2004, "word " * 60_000)]
    items = [(n, " ".join(draw.choice(words[:400]) for _ in range(draw.choice((1, 4, 30))))) for n in range(25)]
    return docs, items + [(90, "Ünder 日本"), (91, ""), (92, None), (93, "nowhere"), (94, "WORD")]


@pytest.mark.parametrize("block, pairs", [(1_000_000, 50_000), (200, 100)])
def test_same_as_scoring_every_document(spark, tables, monkeypatch, block, pairs):
    docs, items = tables
    monkeypatch.setattr(rs, "PAIRS_AT_ONCE", pairs)
    monkeypatch.setattr(rs, "BLOCK_POSTINGS", block)
    found = rs.ranked_search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, ITEMS), k=7)
    assert sorted(tuple(row) for row in found.collect()) == plain_search(docs, items, 7)


def test_reading_stops_once_no_other_document_can_be_better():
    """One document outscores a list's many others, which are not all read."""
    n = 50_000
    impacts = np.ones(n, np.int64)
    impacts[123] = 10
    lists = rs.ImpactLists(np.arange(n), np.ones(n, np.int64), np.zeros(n, np.int64), impacts, 1)
    scores, docs = lists.best(np.array([0]), 1)
    assert (scores.tolist(), docs.tolist()) == ([10], [123])
    looked_up = []
    lists._look_up = lambda docs, *rest, plain=lists._look_up: looked_up.extend(docs) or plain(docs, *rest)
    lists.best(np.array([0]), 1)
    assert len(looked_up) == rs.FIRST_READ


def test_items_that_share_an_id_are_one_and_other_columns_do_not_matter(spark):
    docs = spark.createDataFrame([(1, "red", "x"), (2, "blue", "y")], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(5, "red", 1), (5, "blue", 2), (None, "blue", 3)], ITEMS + ", doc_id int")
    found = rs.ranked_search(docs, items).select("item_id", "rank", "doc_id").collect()
    assert sorted(map(tuple, found), key=repr) == [(5, 1, 1), (5, 2, 2), (None, 1, 2)]


def test_empty_tables(spark, no_docs):
    some = spark.createDataFrame([(1, "red")], ITEMS)
    assert rs.ranked_search(no_docs, some).count() == 0
    assert rs.ranked_search(some, some.where("false"), doc_id="item_id").count() == 0


def test_query_on_whole_tables(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", "text").collect()
    found = documents_for_items(spark, sf001)
    assert sorted(tuple(row) for row in found.collect()) == plain_search(docs, items, 50)
