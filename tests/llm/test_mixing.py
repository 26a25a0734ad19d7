import math

import pytest
from pyspark.sql import functions as F

from ridescope.llm import mixing
from ridescope.llm.mixing import mix_sources, poisson_table, repetition_rates


def test_table_is_the_poisson_distribution(spark):
    got = spark.range(1).select(poisson_table(F.lit(2.5))).first()[0]
    want = [sum(math.exp(-2.5) * 2.5**j / math.factorial(j) for j in range(k + 1)) for k in range(10)]
    assert got[:10] == pytest.approx(want)


@pytest.mark.parametrize("broadcast_rows", [100_000, 0])
def test_shares_meet_the_weights(spark, monkeypatch, broadcast_rows):
    """The joined and the broadcast way of handing out rates give the same mixture."""
    monkeypatch.setattr(mixing, "BROADCAST_ROWS", broadcast_rows)
    docs = spark.range(20_000).selectExpr("id as doc_id", "if(id % 10 < 9, 'big', if(id = 9, 'tiny', 'small')) as source")
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), ("tiny", 0.02), ("gone", 5.0)], "source string, weight double")
    mixed = mix_sources(docs, weights, seed=3)
    got = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert got["big"] == pytest.approx(20_000 / 2.02, rel=0.05)
    assert got["small"] == pytest.approx(20_000 / 2.02, rel=0.05)
    assert got["tiny"] == pytest.approx(198, abs=60)  # one document, repeated by a mean above the table's
    again = mix_sources(docs.repartition(5), weights, seed=3)
    assert mixed.exceptAll(again).count() == 0 == again.exceptAll(mixed).count()


def test_odd_rows(spark, odd_docs, no_docs):
    docs = odd_docs.selectExpr("*", "'x' as copy", "'y' as rate")
    mixed = mix_sources(docs)
    assert set(mixed.columns) == set(docs.columns)
    assert mixed.where("doc_id = 7").count() % 2 == 0
    assert {r["source"] for r in repetition_rates(odd_docs, None).collect()} == {"a", "b", None}
    nothing = spark.createDataFrame([("a", None), ("b", -1.0)], "source string, weight double")
    assert mix_sources(odd_docs, nothing).count() == 0 == mix_sources(no_docs).count()


def test_main_path_runs_no_python(odd_docs):
    plan = mix_sources(odd_docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "ArrowEval" not in plan and "NestedLoop" not in plan
