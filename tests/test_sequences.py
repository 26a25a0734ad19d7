"""Sequence windows against SQL; forecasts against simple invariants."""

from __future__ import annotations

import math

import pytest

from ridescope.plans import sequences as s
from tests.conftest import assert_same_rows

CASES = [
    (s.sequence_windows, s.SEQUENCE_WINDOWS_SQL),
    (s.normalize_windows, s.NORMALIZE_WINDOWS_SQL),
    (s.ordered_split, s.ORDERED_SPLIT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sf001, sql)


def test_small_windows(spark):
    from ridescope.operators.sequences import normalize_windows, sequence_windows

    rows = spark.createDataFrame([(i, c) for i, c in enumerate([0, 1, 3, 1, 7])], "pickup_hour int, Completed int")
    wins = sequence_windows(rows, seq_len=2).orderBy("start_hour").collect()
    assert [list(r.window) for r in wins] == [[1.0, 2.0, 4.0], [2.0, 4.0, 2.0]]
    norm = normalize_windows(sequence_windows(rows, seq_len=2)).orderBy("start_hour").collect()
    assert [list(r.window) for r in norm] == [[0.0, 1.0, 3.0], [0.0, 1.0, 0.0]]


def test_forecasts(spark, sf01):
    one = s.one_step_forecast(spark, sf01).collect()
    assert one
    err = math.sqrt(sum((r.prediction - r.actual) ** 2 for r in one) / len(one))
    zero = math.sqrt(sum(r.actual**2 for r in one) / len(one))
    assert err <= 1.1 * zero
    rec = s.recursive_forecast(spark, sf01).collect()
    assert all(math.isfinite(r.prediction) for r in rec)
    first = {r.start_hour: r.prediction for r in one}
    step1 = [r for r in rec if r.step == 1]
    assert step1
    ordered = sorted(first)
    for r in step1:
        assert r.prediction == pytest.approx(first[ordered[r.block * 24]], rel=1e-9, abs=1e-9)
