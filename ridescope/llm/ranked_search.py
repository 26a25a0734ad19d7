"""Exact ranked text search with the Best Position Algorithm.

Each term has a list of the documents that hold it, by falling impact on their
score. The lists of an item's terms are read side by side from the top. A
document that turns up in one of them is looked up in all others at once, which
gives its whole score and marks its positions there as seen. A list's best
position is the end of its unbroken run of seen positions, so a document not
yet met can add no more than the impact that follows it. Reading stops when
these impacts together are strictly below the k-th best score.

Documents are searched in blocks, each with lists of its own, and the blocks'
best results are ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Different (item, term) pairs that are searched in one pass over the documents.
PAIRS_AT_ONCE = 50_000
# Postings that a task holds in its lists at a time.
BLOCK_POSTINGS = 1_000_000
# List positions that are read at once, first and at most.
FIRST_READ, LAST_READ = 64, 8192

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# The same rule for UTF-8 bytes: digits, letters and all bytes beyond ASCII stay.
_FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).translate(
    bytes.maketrans(UPPER.encode(), LOWER.encode())
)


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order and with repeats."""
    return text.translate(_FOLDED).split()


class ImpactLists:
    """The impact-ordered lists of one block of documents.

    ``sizes`` says how many of the postings (``terms`` and ``impacts``) belong
    to each document, in order.
    """

    def __init__(self, doc_ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        self.doc_ids, self.sizes, self.terms, self.impacts = doc_ids, sizes, terms, impacts
        self.first = np.cumsum(sizes) - sizes
        order = np.lexsort((-impacts, terms))
        self.listed_docs = np.repeat(np.arange(len(sizes)), sizes)[order]
        self.listed_impacts = impacts[order]
        self.positions = np.empty(len(order), np.int64)
        self.positions[order] = np.arange(len(order))
        self.bounds = np.searchsorted(terms[order], np.arange(n_terms + 1))

    def _look_up(self, docs: np.ndarray, wanted: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """Whole scores of documents; their positions in the wanted lists become seen."""
        sizes = self.sizes[docs]
        starts = np.cumsum(sizes) - sizes
        postings = np.arange(sizes.sum()) + np.repeat(self.first[docs] - starts, sizes)
        asked = wanted[self.terms[postings]]
        seen[self.positions[postings[asked]]] = True
        return np.add.reduceat(np.where(asked, self.impacts[postings], 0), starts)

    def best(self, terms: np.ndarray, k: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``k`` best documents, and perhaps some further ones.

        Documents that score below ``floor`` may be left out.
        """
        wanted = np.zeros(len(self.bounds) - 1, bool)
        wanted[terms] = True
        seen = np.zeros(len(self.positions), bool)
        met = np.zeros(len(self.sizes), bool)
        ends = self.bounds[terms + 1]
        read, best_position = self.bounds[terms], self.bounds[terms]
        scores, docs, width = np.zeros(0, np.int64), np.zeros(0, np.int64), FIRST_READ
        while (read < ends).any():
            rows = (read[:, None] + np.arange(width))[read[:, None] + np.arange(width) < ends[:, None]]
            new = np.unique(self.listed_docs[rows])
            new = new[~met[new]]
            if len(new):
                met[new] = True
                scores = np.concatenate([scores, self._look_up(new, wanted, seen)])
                docs = np.concatenate([docs, new])
            best_position = np.array([_run_end(seen, b, e) for b, e in zip(best_position, ends)])
            open_lists = best_position < ends
            threshold = self.listed_impacts[best_position[open_lists]].sum()
            if len(scores) >= k:
                kept = np.argpartition(-scores, k - 1)
                floor = max(floor, scores[kept[k - 1]])
            if threshold < floor:
                break
            read = np.maximum(np.minimum(read + width, ends), best_position)
            width = min(2 * width, LAST_READ, BLOCK_POSTINGS // len(terms) + 1)
        good = (scores >= floor) & (scores > 0)
        return scores[good], self.doc_ids[docs[good]]


def _run_end(seen: np.ndarray, start: int, end: int) -> int:
    """Where the run of seen positions from ``start`` on ends."""
    while start < end and seen[start]:
        stop = min(end, start + 4096)
        unseen = int(np.argmin(seen[start:stop]))
        if not seen[start + unseen]:
            return start + unseen
        start = stop
    return start


def _posted(numbers: dict[bytes, int], doc_id: str, text: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each document's length and its counts of the numbered terms."""

    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for value in batch.column(text).cast(pa.binary()):
                words = terms_of(value.as_py() or b"")
                found = Counter(map(numbers.get, words))
                found.pop(None, None)
                lengths.append(len(words))
                terms.append(list(found))
                counts.append(list(found.values()))
            columns = [batch.column(doc_id), pa.array(lengths, pa.int64())]
            columns += [pa.array(c, pa.list_(pa.int32())) for c in (terms, counts)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "length", "terms", "counts"])

    return of_batches


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together until they hold enough postings."""
    held, postings = [], 0
    for batch in batches:
        held.append(batch)
        postings += len(batch.column("terms").flatten())
        if postings >= BLOCK_POSTINGS:
            yield pa.Table.from_batches(held)
            held, postings = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _searched(items: list[np.ndarray], weights: np.ndarray, n_docs: int, n_words: int, k: int):
    """The best documents of a task's blocks for each item, by the item's place."""

    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]
        for block in _blocks(batches):
            terms, counts = (block.column(c).combine_chunks() for c in ("terms", "counts"))
            sizes = np.diff(terms.offsets.to_numpy())
            terms, counts = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
            size_norm = 50 + 50 * block.column("length").to_numpy() * n_docs // n_words
            impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * np.repeat(size_norm, sizes)))
            lists = ImpactLists(block.column("doc_id").to_numpy(), sizes, terms, impacts, len(weights))
            for place, wanted in enumerate(items):
                scores, ids = best[place]
                more = lists.best(wanted, k, int(scores[-1]) if len(scores) == k else 0)
                scores, ids = np.concatenate([scores, more[0]]), np.concatenate([ids, more[1]])
                order = np.lexsort((ids, -scores))[:k]
                best[place] = scores[order], ids[order]
        places = np.repeat(np.arange(len(items)), [len(scores) for scores, _ in best])
        columns = [places, *(np.concatenate([b[c] for b in best]) for c in (1, 0))] if items else [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["place", "doc_id", "score"])

    return of_batches


def ranked_search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Each item's ``k`` highest-scoring documents, ties by the smaller id.

    Terms are runs of ASCII letters and digits and of any characters beyond
    ASCII; only A-Z are lower-cased. A term counts for more the fewer documents
    hold it, the more often it occurs in the document, and the shorter the
    document is. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``;
    documents with none of the item's terms are not listed.

    A null or empty text has no terms. Documents without an id count in the
    statistics but can't be found. Rows that repeat a document's id are ranked
    one by one; rows that share an item's id, null included, make one item with
    the terms of all. An empty table gives an empty result.

    All documents are read once for each ``PAIRS_AT_ONCE`` terms of items.
    """
    spark = docs.sparkSession
    words = F.split(F.translate(item_text, UPPER, LOWER), SEPARATORS)
    pairs = items.select(F.col(item_id).alias("item_id"), F.explode(words).alias("term")).where("term <> ''")
    pairs = pairs.distinct().checkpoint()
    passes = -(-pairs.count() // PAIRS_AT_ONCE)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    schema = f"item_id {items.schema[item_id].dataType.simpleString()}, rank int, doc_id long, score long"
    results = spark.createDataFrame([], schema)
    for turn in range(passes):
        wanted = pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == turn)
        results = results.union(_one_pass(texts, wanted, k).select(results.columns))
    return results


def _one_pass(texts: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    """Search for a bounded number of items, given as (item, term) pairs."""
    terms_by_item: dict = {}
    for row in wanted.collect():
        terms_by_item.setdefault(row["item_id"], []).append(row["term"].encode())
    numbers = {term: n for n, term in enumerate(sorted(set(chain(*terms_by_item.values()))))}
    index = texts.mapInArrow(
        _posted(numbers, "doc_id", "text"), "doc_id long, length long, terms array<int>, counts array<int>"
    ).checkpoint()
    n_docs, n_words = index.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(numbers), np.int64)
    for term, count in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(h) + 1))) for h in holding], np.int64)
    lists = [np.array(sorted(numbers[t] for t in terms)) for terms in terms_by_item.values()]
    search = _searched(lists, weights, n_docs, max(n_words, 1), k)
    found = index.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(search, "place long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("place").orderBy(F.desc("score"), "doc_id"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    ids = texts.sparkSession.createDataFrame(list(enumerate(terms_by_item)), f"place long, item_id {wanted.schema['item_id'].dataType.simpleString()}")
    return best.join(F.broadcast(ids), "place").checkpoint()
