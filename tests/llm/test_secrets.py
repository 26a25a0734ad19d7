import random
import string

from ridescope.llm.secrets import base_spans, encoding_of, find_secrets, group_bounds, least_randomness, random_candidates, randomness
from tests.llm.conftest import DOCS


def test_patterns():
    """The credentials are made up for the test."""
    key = "AKIA" + "A1B2" * 4
    text = f"é Password = 'hunter22' token: abc secret=token=abcdef {key} {'0af' * 8} paſſword=abcdefgh"
    found = [(s.kind, text[s.start : s.end]) for s in base_spans(text)]
    assert found == [
        ("assign", "Password = 'hunter22"),
        ("assign", "secret=token=abcdef"),
        ("access", key),
        ("hex", "0af" * 8),
    ]
    assert base_spans("password: token = abcdefgh") == []


def test_tokens_inside_known_secrets_are_left_out():
    """The credentials are made up for the test."""
    token = "aB3" * 8
    text = f"{token} secret={token} {token} password: x{token}/{'0af' * 8} {token}"
    found = [text[start:end] for start, end, *_ in random_candidates(text, base_spans(text))]
    assert found == [token] * 3


def test_random_tokens_are_found_and_ids_are_not(spark):
    """The tokens are drawn for the test; the others count up or repeat."""
    draw = random.Random(9)
    letters = string.ascii_letters + string.digits
    tokens = ["".join(draw.choice(letters) for _ in range(39)) + draw.choice(string.digits) for _ in range(80)]
    plain = [f"Section{k:03d}aaaaaaaaaaaaaaaaBBBBBBBBBBBBBB" for k in range(80)]
    assert {encoding_of(t) for t in tokens} == {"base62"}
    assert sum(randomness(t, "base62") > 0.01 for t in tokens) > 70
    docs = spark.createDataFrame([(k, f"see {t} now", "en", "a") for k, t in enumerate(tokens + plain)], DOCS)
    hits = {r["doc_id"] for r in find_secrets(docs).where("size(spans) > 0").collect()}
    assert len([h for h in hits if h < 80]) > 60 and not [h for h in hits if h >= 80]


def test_false_share_sets_the_bound():
    even = {b: 10 for b in range(20)}
    assert least_randomness(even) == 0
    assert 0 < least_randomness(even | {0: 500}) <= 0.1
    assert least_randomness({0: 500}) == 1


def test_a_lone_random_token_is_found_19_times_in_20():
    for others in ({}, {"ids": {0: 5000}}, {"keys": {b: 50 for b in range(20)}}):
        accepted = [b / 20 >= group_bounds(others | {"lone": {b: 1}})["lone"] for b in range(20)]
        assert accepted == [False] + [True] * 19
    assert group_bounds({"ids": {0: 5000, 1: 900, 2: 300}})["ids"] >= 0.15


def test_odd_rows(odd_docs, no_docs):
    got = find_secrets(odd_docs.selectExpr("*", "1 as spans", "2 as found"))
    assert got.count() == odd_docs.count() and got.where("size(spans) <> 0").count() == 0
    assert find_secrets(no_docs).count() == 0
