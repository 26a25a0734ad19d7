import random

from ridescope.llm.divergence import Limits, fit_references, judge, judge_quality, repeated_words
from tests.llm.conftest import DOCS


def prose(words, draw, n):
    common = words[:12]
    return " ".join(draw.choice(common) if draw.random() < 0.5 else draw.choice(words) for _ in range(n))


def test_base_measures():
    row = judge("a b c d a b c\n x*y \n\n x*y \n a\x0bé", None, {}, Limits())
    assert row[:6] == (11, 15, 2, 1, 6, True)


def test_repeated_words_match_a_plain_count():
    draw = random.Random(1)
    for _ in range(200):
        words = [bytes([draw.choice(b"abc")]) for _ in range(draw.randint(0, 12))]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert repeated_words(words) == len(inside)


def test_unlike_texts_fail_and_clean_ones_stay(spark, words):
    draw = random.Random(3)
    rows = [(k, prose(words, draw, draw.randint(60, 400)), "en", "a") for k in range(200)]
    junk = [(900, prose(words, draw, 200).replace(" ", "%%% "), "en", "a"), (901, " | ".join(words[300:500]), None, "a")]
    docs = spark.createDataFrame(rows + junk, DOCS)
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(docs, fit_references(docs)).collect()}
    assert all(kept[k] for k in range(200)) and not kept[900] and not kept[901]


def test_odd_rows(odd_docs, no_docs):
    got = judge_quality(odd_docs.selectExpr("*", "'x' as kept"), fit_references(odd_docs))
    assert got.count() == odd_docs.count()
    assert got.where("kept").count() == 0 and got.where("doc_id = 1 and n_words = 0").count() == 1
    assert judge_quality(odd_docs, fit_references(no_docs)).where("doc_id = 5 and base_failed").count() == 1


def test_references_count_every_word_however_texts_are_dealt(spark):
    """A rare word of a long text counts as much as one of a short text."""
    texts = ["b " * 4_999 + "rare", "a " * 44_999 + "rare"]
    docs = spark.createDataFrame([(k, text, "en", "a") for k, text in enumerate(texts)], DOCS)
    for dealt in (docs.coalesce(1), docs.repartition(2, "doc_id"), docs.repartition(5)):
        reference = fit_references(dealt)["en"]
        shares = dict(zip(reference.words, reference.word_shares.tolist()))
        assert shares == {b"a": 44_999 / 50_000, b"b": 4_999 / 50_000, b"rare": 2 / 50_000}
        assert reference.word_shares[-1] == 0
