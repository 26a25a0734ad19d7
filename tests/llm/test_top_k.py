import numpy as np
from pyspark.sql import functions as F

from ridescope.llm import top_k as module
from ridescope.llm.top_k import top_k

ROWS = "vec_id long, vector array<long>"


def test_matches_brute_force_in_blocks(spark, monkeypatch):
    """Ties, copies and several blocks of rows and queries."""
    monkeypatch.setattr(module, "BLOCK_ROWS", 150)
    monkeypatch.setattr(module, "QUERY_ROWS", 20)
    draw = np.random.default_rng(4)
    vectors = draw.integers(-90, 90, (600, 12))
    vectors[100:180] = vectors[100]
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], ROWS)
    want = []
    for q in range(0, 600, 10):
        order = sorted((-int(vectors[q] @ vectors[c]), c) for c in range(600) if c != q)[:5]
        want += [(q, rank, c, -score) for rank, (score, c) in enumerate(order, 1)]
    assert sorted(map(tuple, top_k(rows, F.col("vec_id") % 10 == 0).collect())) == want


def test_odd_rows(spark):
    rows = [(0, [1, 2]), (1, [0, 0]), (2, None), (3, [1, None]), (4, [3, 3]), (4, [3, 3]), (None, [1, 1]), (5, [1])]
    got = top_k(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 5 == 0).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 4, 9), (0, 2, 1, 0)]
    assert top_k(spark.createDataFrame([], ROWS), F.lit(True)).count() == 0
