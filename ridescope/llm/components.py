"""Connected groups of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

LINKS_IN_PART = 250_000


def _state(links: DataFrame) -> Row:
    """Number and checksum of the links, to tell a round that changed nothing."""
    return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest member of each node's connected group.

    ``links`` has the integer columns ``a`` and ``b``. Alternating star steps
    hang a node's larger neighbours, then its smaller ones, on the smallest
    node in reach, until every group is a star; that takes few rounds even for
    long chains. Nodes are counted and moved in Spark only, and each round ends
    in a checkpoint. Returns ``node`` and ``root``, the root itself included.
    An empty table of links gives an empty result.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    state = _state(links)
    while state[0]:
        # Few links need few files, whatever the session's number of partitions.
        parts = state[0] // LINKS_IN_PART + 1
        links = _hang_smaller(_lower(links).coalesce(parts)).distinct().coalesce(parts).checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.union(stars.select("root", "root").distinct())


def _lower(links: DataFrame) -> DataFrame:
    """Move each link from its smaller end to the smallest neighbour of that end.

    A node on which many others hang has no smaller neighbour, so its links only
    pass through an outer join, which can be split.
    """
    least = links.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("least"))
    return links.join(least, "b", "left").select("a", F.coalesce("least", "b").alias("b"))


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Hang each node, and its smaller neighbours, on the smallest of these."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).where("a <> b")
