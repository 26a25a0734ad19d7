"""Exact top-k search over an impact-ordered index, one score level at a time.

The index keeps, for each dimension, postings of vectors with a component
there, in segments by quantised impact (the power of two below the component's
size). Segments are processed from the highest impact down, adding to partial
scores. What is left of a vector bounds how far its score can still move. Once
the bounds prove that few vectors can be among the best, those are scored
exactly; nothing else ends the search early.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors and queries that one task holds at a time.
BLOCK_ROWS = 8192
QUERY_ROWS = 512


class ImpactIndex:
    """Postings of one block of integer vectors, by descending impact level."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        size = np.abs(vectors)
        level = np.where(size > 0, np.frexp(size.astype(float))[1], 0)
        self.segments = []
        left = (vectors.astype(float) ** 2).sum(axis=1)
        for impact in sorted(set(np.unique(level)) - {0}, reverse=True):
            here = level == impact
            postings = [(d, rows) for d in range(vectors.shape[1]) if len(rows := np.flatnonzero(here[:, d]))]
            left = left - (np.where(here, vectors, 0).astype(float) ** 2).sum(axis=1)
            self.segments.append((postings, np.sqrt(np.maximum(left, 0))))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, int]]:
        """Query id, vector id and exact score of each query's best ``k`` of the block."""
        scores = np.zeros((len(self.ids), len(queries)))
        own = self.ids[:, None] == query_ids[None, :]
        reach = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
        possible = ~own
        for postings, left in self.segments:
            for dimension, rows in postings:
                scores[rows] += self.vectors[rows, dimension, None] * queries[:, dimension].astype(float)
            if len(self.ids) <= k + 1:
                continue
            # Rounding can't exceed a small share of the largest product.
            slack = left[:, None] * reach * (1 + 1e-9) + 1e-6
            low = np.where(own, -np.inf, scores - slack)
            best = np.partition(low, len(low) - k, axis=0)[len(low) - k]
            possible = ~own & (scores + slack >= best)
            if possible.sum() <= 8 * k * len(queries):
                break
        found = []
        for column in range(len(queries)):
            rows = np.flatnonzero(possible[:, column])
            exact = self.vectors[rows] @ queries[column]
            order = np.lexsort((self.ids[rows], -exact))[:k]
            found += [(int(query_ids[column]), int(self.ids[rows[o]]), int(exact[o])) for o in order]
        return found


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and integer vectors; each id once."""
    vectors = table.column("vector").combine_chunks()
    ids, first = np.unique(table.column("id").to_numpy(), return_index=True)
    return ids, vectors.flatten().to_numpy().reshape(table.num_rows, -1)[first]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Each query's ``k`` best other vectors by integer inner product.

    ``vector`` is an array of whole numbers; ``is_query`` marks the rows that
    are queries. Every query is compared with every row but its own, in blocks
    of bounded size: a row goes to each group of queries, a query to each block
    of rows. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``;
    ties go to the smaller id. Rows with a null id, a null vector or a null
    component take no part, a repeated id counts once, and vectors of different
    lengths are not compared. A query with fewer than ``k`` others gets them all.
    """
    whole = F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull()) & F.col(vec_id).isNotNull()
    rows = vectors.where(whole).select(
        F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("vector"), is_query.alias("asks")
    )
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, groups = -(-n // BLOCK_ROWS) or 1, -(-asking // QUERY_ROWS) or 1

    def part(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    length = F.size("vector").alias("length")
    indexed = rows.select("id", "vector", length, part(blocks).alias("block"), every(groups).alias("queries"))
    asked = rows.where("asks").select("id", "vector", length, every(blocks).alias("block"), part(groups).alias("queries"))

    def searched(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if candidates.num_rows and queries.num_rows:
            found = ImpactIndex(*_matrix(candidates)).search(*_matrix(queries), k)
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    cell = ("length", "block", "queries")
    pairs = indexed.groupBy(*cell).cogroup(asked.groupBy(*cell))
    found = pairs.applyInArrow(searched, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
