"""Model queries: quality floors, invariants and small exact cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F


def test_random_split_ignores_partitioning(spark, sf001):
    from ridescope.operators.splits import random_split

    base = spark.range(0, 20000).withColumnRenamed("id", "rideId")
    a = {r.rideId: r.split for r in random_split(base).collect()}
    b = {r.rideId: r.split for r in random_split(base.repartition(7).orderBy(F.rand(3))).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.25) <= 0.01
