import math
import random
from collections import Counter

from pyspark.sql import functions as F

from ridescope.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls

RULES = [Rule("good.org/", ALLOW), Rule("good.org/bad/", BLOCK), Rule("com/x", BLOCK)]


def judged(spark, urls):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {r["url"]: r for r in filter_urls(pages, RULES).collect()}


def test_rules(spark):
    got = judged(
        spark,
        [
            "http://A.Good.org/a?b",
            "x://good.org/bad/1",
            "http://good.org",
            "http://notgood.org/a",
            "http://a.com/xy#z",
            "a.com/x",
            None,
            "",
            "http://é.com?x=/x",
        ],
    )
    told = {u: (r["host"], r["path"], r["rule"]) for u, r in got.items()}
    assert told["http://A.Good.org/a?b"] == ("a.good.org", "/a", "good.org/")
    assert told["x://good.org/bad/1"] == ("good.org", "/bad/1", "good.org/bad/")
    assert told["http://good.org"] == ("good.org", "", None)
    assert told["http://notgood.org/a"] == ("notgood.org", "/a", None)
    assert told["http://a.com/xy#z"] == ("a.com", "/xy", "com/x")
    assert told["a.com/x"] == told[None] == told[""] == ("", "", None)
    assert told["http://é.com?x=/x"] == ("é.com", "", None)
    assert {r["verdict"] for r in got.values()} <= {ALLOW, BLOCK}


def test_model_carries_verdicts_over(spark):
    draw = random.Random(8)
    urls = [f"http://good.org/news/{draw.randrange(10**6)}" for _ in range(300)]
    urls += [f"http://a{draw.randrange(99)}.com/x/casino-pills-{draw.randrange(10**6)}" for _ in range(300)]
    clean = [f"http://other.net/news/{k}" for k in range(50)]
    spam = [f"http://other.net/casino-pills-{k}" for k in range(50)]
    got = judged(spark, urls + clean + spam)
    assert sum(got[u]["verdict"] == ALLOW for u in clean) >= 48
    assert sum(got[u]["verdict"] == BLOCK for u in spam) >= 48


def test_queries_fragments_and_urls_without_a_scheme_are_read(spark):
    draw = random.Random(4)
    urls = [f"http://good.org/{draw.randrange(10**6)}?news=1#top" for _ in range(300)]
    urls += [f"http://a{draw.randrange(99)}.com/x{draw.randrange(10**6)}?casino-pills#buy" for _ in range(300)]
    clean = [f"{start}{k}?news=1#top" for start in ("http://other.net/", "other.net/") for k in range(20)]
    spam = [f"{start}{k}?casino-pills#buy" for start in ("http://other.net/", "other.net/") for k in range(20)]
    got = judged(spark, urls + clean + spam)
    assert sum(got[u]["verdict"] == ALLOW for u in clean) >= 38
    assert sum(got[u]["verdict"] == BLOCK for u in spam) >= 38


def test_without_decided_urls_all_pass(spark):
    assert judged(spark, ["http://a.net/1"])["http://a.net/1"]["verdict"] == ALLOW
    assert judged(spark, []) == {}


def test_counts_stay_exact_with_many_different_urls(spark):
    draw = random.Random(5)

    def noise():
        return "".join(draw.choice("abcdefghijklmnopqrstuvwxyzé0123456789") for _ in range(40))

    good = [f"http://good.org/news/{noise()}" for _ in range(6000)]
    bad = [f"http://a.com/x/casino/{noise()}" for _ in range(6000)]
    asked = [f"http://other.net/{word}/{noise()}" for word in ("news", "casino") for _ in range(20)]
    got = judged(spark, good + bad + asked)
    hashed = spark.createDataFrame([(u,) for u in good + bad], "url string").where(F.pmod(F.xxhash64("url"), F.lit(4)) != 0)
    learned = {r["url"] for r in hashed.collect()}

    def pieces(url):
        text = b"\n" * 5 + url.encode() + b"\n"
        return [[(text[i - k : i], text[i - k : i + 1]) for k in range(6)] for i in range(5, len(text))]

    def log_likelihood(url, known):
        logs = []
        for place in pieces(url):
            chance = 1 / 256
            for k, (before, after) in enumerate(place):
                chance = (known[k, after, 1] + 4 * chance) / (known[k, before, 0] + 4)
            logs.append(math.log(min(chance, 1)))
        return sum(logs) / len(logs)

    known = []
    for urls in (good, bad):
        places = (place for url in urls if url in learned for place in pieces(url))
        known.append(Counter(key for place in places for k, (b, a) in enumerate(place) for key in ((k, b, 0), (k, a, 1))))
    for url in asked:
        exact = log_likelihood(url, known[0]) - log_likelihood(url, known[1])
        assert abs(got[url]["url_score"] - exact) < 1e-6
