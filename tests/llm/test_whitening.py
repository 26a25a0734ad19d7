"""Whitening against a dense eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from ridescope.llm.queries import whitened_embeddings
from ridescope.llm.whitening import largest_eigenpairs, whiten

VECTORS = "vec_id long, vector array<long>"


def plain_whitening(x: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Whitened coordinates and shares of the variance from the whole covariance matrix."""
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1][:count], vectors[:, ::-1][:, :count]
    return centred @ vectors / np.sqrt(values), values / (centred**2).sum() * len(x)


def assert_whitened(rows: list, x: np.ndarray, count: int) -> None:
    """``rows`` in the order of ``x``, then by component; signs are free."""
    whitened, shares = plain_whitening(x.astype(float), count)
    found = np.array([row["whitened"] for row in rows]).reshape(len(x), count)
    signs = np.sign((found * whitened).sum(axis=0))
    assert np.abs(found * signs - whitened).max() < 1e-9
    assert np.allclose([row["explained"] for row in rows[:count]], shares, rtol=1e-10)
    sums = [int(s) for s in x.sum(axis=0)]
    exact = [sum((len(x) * int(c) - s) ** 2 for c, s in zip(row, sums)) for row in x]
    assert [row["deviation"] for row in rows[::count]] == exact
    assert {row["n"] for row in rows} == {len(x)} and max(row["identity_error"] for row in rows) < 1e-10


@pytest.mark.parametrize("dims, falling", [(40, False), (150, True), (150, False)])
def test_eigenpairs_are_those_of_the_dense_matrix(dims, falling):
    draw = np.random.default_rng(1)
    x = draw.standard_normal((2000, dims)) / (np.sqrt(np.arange(1, dims + 1)) if falling else 1)
    matrix = x.T @ x / len(x)
    values, vectors = largest_eigenpairs(lambda v: matrix @ v, dims, 4)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4], rtol=1e-12)
    assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() < 1e-12 * values[0]


def test_far_from_the_origin_with_odd_rows(spark):
    """A large common offset, repeated rows and ids, and vectors that take no part."""
    draw = np.random.default_rng(2)
    x = (draw.standard_normal((200, 12)) * np.arange(3, 15) * 10).astype(int) + 10_000_000
    x[7] = x[8]
    rows = [(k, row.tolist()) for k, row in enumerate(x)]
    odd = [(900, None), (901, []), (902, [1, 2]), (903, [None] * 12)]
    table = spark.createDataFrame(rows + odd, VECTORS).selectExpr("*", "1 AS x", "2 AS component")
    found = whiten(table, components=5).orderBy("vec_id", "component").collect()
    assert_whitened(found, x, 5)


def test_rows_without_an_id_count_too(spark):
    rows = [(None, [1, 0]), (None, [3, 1]), (5, [9, 1]), (5, [9, 1])]
    found = whiten(spark.createDataFrame(rows, VECTORS)).collect()
    assert len(found) == 8 and {row["n"] for row in found} == {4}


def test_nothing_to_scale_gives_no_rows(spark):
    assert whiten(spark.createDataFrame([], VECTORS)).count() == 0
    assert whiten(spark.createDataFrame([(1, [4, 5]), (2, [4, 5])], VECTORS)).count() == 0
    line = spark.createDataFrame([(k, [k, 2 * k, 7]) for k in range(5)], VECTORS)
    assert {row["component"] for row in whiten(line).collect()} == {1}


def test_deviation_beyond_64_bits_is_null(spark):
    found = whiten(spark.createDataFrame([(1, [0]), (2, [2**40])], VECTORS)).collect()
    assert [row["deviation"] for row in found] == [None, None]
    assert sorted(row["whitened"] for row in found) == [-1, 1]


def test_query_on_whole_tables(spark, sf001):
    found = whitened_embeddings(spark, sf001).orderBy("vec_id", "component").collect()
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").where("embedding IS NOT NULL").orderBy("vec_id").collect()
    x = np.floor(np.array([row["embedding"] for row in rows]) * 1024).astype(int) + 100_000
    assert_whitened(found, x, 8)
