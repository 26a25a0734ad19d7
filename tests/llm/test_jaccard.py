import random
from itertools import combinations

from ridescope.llm import jaccard
from ridescope.llm.components import connected_groups
from ridescope.llm.jaccard import Forest, near_duplicates
from tests.llm.conftest import DOCS


def shingle_set(text):
    words = (text or "").split()
    width = min(5, len(words))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()


def brute_force(rows):
    """Class and number of links of each document, from all pairs."""
    over = {r[0]: r[0] for r in rows}
    links = {r[0]: set() for r in rows}

    def root(x):
        while over[x] != x:
            x = over[x]
        return x

    sets = {r[0]: shingle_set(r[1]) for r in rows}
    words = {r[0]: (r[1] or "").split() for r in rows}
    for a, b in combinations(sorted(over), 2):
        union = sets[a] | sets[b]
        if union and len(sets[a] & sets[b]) / len(union) >= 0.8:
            x, y = sorted((root(a), root(b)))
            over[y] = x
            if words[a] != words[b]:
                links[a].add(tuple(words[b]))
                links[b].add(tuple(words[a]))
    return {x: (root(x), len(links[x])) for x in over}


def found(df):
    return {r["doc_id"]: (r["class_id"], r["n_links"]) for r in df.collect()}


def test_matches_all_pairs(spark, words, monkeypatch):
    """A large group of near copies spans several cells; none of its links is lost."""
    monkeypatch.setattr(jaccard, "CELL_TEXTS", 25)
    draw = random.Random(5)
    rows = []

    def add(text):
        rows.append((len(rows), text, "en", "a"))

    base = [draw.choice(words) for _ in range(120)]
    for _ in range(90):
        near = list(base)
        for _ in range(draw.randint(0, 4)):
            near[draw.randrange(len(near))] = draw.choice(words)
        add(" ".join(near))
    for k in range(60):
        own = [draw.choice(words) for _ in range(draw.randint(1, 150))]
        add(" ".join(own + base[:60] * (k % 2)))
        if k % 3 == 0:
            add("  ".join(own + base[:60] * (k % 2)))
    assert found(near_duplicates(spark.createDataFrame(rows, DOCS))) == brute_force(rows)


def test_one_id_with_different_texts_keeps_all_links(spark, words):
    first, second = (" ".join(words[at : at + 60]) for at in (0, 100))
    rows = [(1, first), (1, second), (1, second), (4, first + " more"), (7, second + " more"), (8, "else")]
    docs = spark.createDataFrame([(*row, "en", "a") for row in rows], DOCS)
    assert found(near_duplicates(docs)) == {1: (1, 1), 4: (1, 1), 7: (1, 1), 8: (8, 0)}


def test_slices_of_a_large_bucket_stay_connected(spark, words, monkeypatch):
    """Near copies of one text, and texts at the threshold, in buckets of many slices."""
    monkeypatch.setattr(jaccard, "SLICE_TEXTS", 20)
    draw, rows = random.Random(3), []
    for _ in range(150):
        near = words[:100]
        near[draw.randrange(100)] = draw.choice(words)
        rows.append((len(rows), " ".join(near), "en", "a"))
    for k in range(30):
        own = words[200 + 20 * k : 250 + 20 * k]
        rows += [(len(rows) + n, " ".join(own + words[n : n + 5]), "en", "a") for n in range(2)]
    assert found(near_duplicates(spark.createDataFrame(rows, DOCS))) == brute_force(rows)


def test_odd_rows(odd_docs, no_docs):
    got = found(near_duplicates(odd_docs.selectExpr("*", "'x' as class_id", "1 as node", "2 as doc")))
    assert got == {1: (1, 0), 2: (2, 0), 3: (3, 0), 4: (4, 0), 5: (5, 0), 6: (6, 0), 7: (7, 0)}
    assert near_duplicates(no_docs).count() == 0


def test_prefix_shortens_to_the_recall():
    assert Forest().prefix() == 5
    assert Forest(recall=0.9).prefix() > Forest().prefix() > Forest(recall=0.9999).prefix()


def test_connected_groups(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(7, k) for k in range(8, 90)]
    random.Random(1).shuffle(chain)
    links = spark.createDataFrame(chain + star + star + [(5, 5)], "a long, b long")
    got = {r["node"]: r["root"] for r in connected_groups(links).collect()}
    assert got == {k: 100 for k in range(100, 161)} | {k: 7 for k in range(7, 90)}
