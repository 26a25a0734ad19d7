"""Join of near-equal texts by the Jaccard similarity of their word shingles.

Candidates come from a forest of tries over MinHash signatures: texts meet where
they share a prefix of one trie's path. Whole paths are matched first, then
prefixes are shortened step by step. Each step compares only branches that are
not connected yet, and the last one is that which hardly finds new links. The
links that are reported rest on whole shingle sets, never on signatures.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridescope.llm.components import connected_groups
from ridescope.llm.words import WordHashes, mixed, shingles, sorted_groups


@dataclass(frozen=True)
class Forest:
    """Shape of the signature forest.

    Paths in the ``trees`` tries are ``depth`` MinHash values long. ``slack`` is
    how far an estimate from a whole signature may lie from the true similarity:
    over four standard deviations at 128 values.
    """

    width: int = 5
    threshold: float = 0.8
    trees: int = 16
    depth: int = 8
    recall: float = 0.998
    slack: float = 0.15

    def prefix(self) -> int:
        """The longest prefix with the wanted recall for pairs at the threshold.

        Prefixes need never be shorter, whatever the texts are like."""
        length = self.depth
        while length > 1 and 1 - (1 - self.threshold**length) ** self.trees < self.recall:
            length -= 1
        return length


def word_hash(words: list[str]) -> int:
    """What tells different texts apart: a signed 64-bit hash of all words in order."""
    value = xxhash.xxh3_64_intdigest(" ".join(words))
    return value - 2**64 if value >= 2**63 else value


def signatures(docs: DataFrame, forest: Forest, doc_id: str, text: str) -> DataFrame:
    """Per row: ``doc``, the hash of its words as ``node``, and its paths as ``marks``.

    Words are split at white space. A path has a byte for each MinHash value. A
    text without words has neither hash nor paths.
    """
    values = forest.trees * forest.depth
    draws = mixed(np.arange(1, 2 * values + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    factors, shifts = (draws[:values] | np.uint64(1)).astype(np.uint32), draws[values:].astype(np.uint32)

    def signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            nodes, marks = [], []
            for value in batch.column(1):
                words = (value.as_py() or "").split()
                if not words:
                    nodes.append(None)
                    marks.append(None)
                    continue
                runs = (shingles(hashes.of(words), forest.width) >> np.uint64(32)).astype(np.uint32)
                least = np.full(values, 2**32 - 1, np.uint32)
                for at in range(0, len(runs), 2048):
                    part = runs[at : at + 2048, None] * factors + shifts
                    np.minimum(least, part.min(axis=0), out=least)
                spread = mixed(least.astype(np.uint64) + np.arange(values, dtype=np.uint64) * np.uint64(2**33))
                nodes.append(word_hash(words))
                marks.append(spread.astype(np.uint8).tobytes())
            columns = [batch.column(0), pa.array(nodes, pa.int64()), pa.array(marks, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "node", "marks"])

    rows = docs.where(f"`{doc_id}` is not null").select(F.col(doc_id).cast("long"), text)
    return rows.mapInArrow(signed, "doc long, node long, marks binary")


class _Union:
    """Groups of the rows seen in one task's bucket."""

    def __init__(self) -> None:
        self.over: list[int] = []

    def add(self) -> int:
        self.over.append(len(self.over))
        return len(self.over) - 1

    def root(self, x: int) -> int:
        while self.over[x] != x:
            self.over[x] = x = self.over[self.over[x]]
        return x

    def join(self, x: int, y: int) -> bool:
        x, y = self.root(x), self.root(y)
        self.over[max(x, y)] = min(x, y)
        return x != y


class _Bucket:
    """Texts that share a prefix, compared with the leaders among them only.

    A text whose estimated similarity to a leader reaches ``near`` follows it; any
    other becomes a leader. If two texts are similar, each is also near the
    other's leader (distances obey the triangle inequality), so linking a text to
    every leader down to the similarity ``far`` keeps the two connected. Only
    leaders are held, and each text gives at most two links.
    """

    def __init__(self, near: float, far: float) -> None:
        self.near, self.far = near, far
        self.leaders: list[int] = []
        self.marks: list[np.ndarray] = []
        self.groups: list[int] = []
        self.linked = _Union()

    def add(self, nodes: np.ndarray, groups: np.ndarray, own: np.ndarray) -> Iterator[tuple[int, int, bool]]:
        """Links of more texts: two nodes, and whether the first is now near one of another group."""
        led, gained = np.zeros(len(nodes), bool), np.zeros(len(nodes), bool)
        first = np.full(len(nodes), -1)

        def compare(leader: int) -> Iterator[tuple[int, int, bool]]:
            alike = (own == self.marks[leader]).mean(axis=1)
            led[alike >= self.near] = True
            gained[(alike >= self.near) & (groups != self.groups[leader])] = True
            close = alike >= self.far
            for other in np.unique(first[close & (first >= 0)]):
                if self.linked.join(int(other), leader):
                    yield self.leaders[other], self.leaders[leader], False
            first[close & (first < 0)] = leader

        for leader in range(len(self.leaders)):
            yield from compare(leader)
        while not led.all():
            row = int(np.argmin(led))
            self.leaders.append(int(nodes[row]))
            self.marks.append(own[row])
            self.groups.append(int(groups[row]))
            yield from compare(self.linked.add())
            led[row] = True
        yield from zip(nodes.tolist(), (self.leaders[k] for k in first), gained.tolist())


# A bucket with more texts than this is dealt into slices.
SLICE_TEXTS = 50_000


def _bucket_links(rows: DataFrame, forest: Forest, far: float) -> DataFrame:
    """Links ``a``, ``b``, ``gained`` within each ``bucket`` of ``node``, ``group`` and ``marks``.

    Where ``whole`` is set, the bucket is a slice of that one, and each of its
    leaders comes out as a row of its own with ``whole``."""

    def linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, bucket = None, None
        for batch in batches:
            keys, nodes, groups = (batch.column(c).to_numpy() for c in ("bucket", "node", "group"))
            own = np.frombuffer(b"".join(batch.column("marks").to_pylist()), np.uint8).reshape(len(keys), -1)
            found: list[tuple] = []
            for start, end in pairwise([0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]):
                if start == end:
                    continue
                if bucket is None or keys[start] != last:
                    last, bucket = keys[start], _Bucket(forest.threshold, far)
                known, whole = len(bucket.leaders), batch.column("whole")[start].as_py()
                for at in range(start, end, 1024):
                    part = slice(at, min(at + 1024, end))
                    found += ((*link, None) for link in bucket.add(nodes[part], groups[part], own[part]))
                if whole is not None:
                    found += ((leader, leader, False, whole) for leader in bucket.leaders[known:])
            if found:
                kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.int64())
                columns = [pa.array(c, kind) for c, kind in zip(zip(*found), kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["a", "b", "gained", "whole"])

    buckets = rows.select("bucket", "node", "group", "marks", "whole").repartition("bucket")
    return buckets.sortWithinPartitions("bucket", "node").mapInArrow(linked, "a long, b long, gained boolean, whole long")


def _paths(forest: Forest, length: int) -> Column:
    """Keys of a text's prefixes of ``length`` values, one for each trie."""
    return F.array(*(F.xxhash64(F.lit(t), F.substring("marks", t * forest.depth + 1, length)) for t in range(forest.trees)))


def prefix_links(texts: DataFrame, forest: Forest, length: int) -> DataFrame:
    """Links that connect every two texts which share a prefix and may be similar.

    ``texts`` has ``node``, ``marks`` and ``group``; prefixes that only texts of
    one group share are left out. A prefix of very many texts is dealt into
    slices, and the leaders of its slices are compared in a second step: those of
    two similar texts are at most three distances apart."""
    met = texts.select("node", "group", F.explode(_paths(forest, length)).alias("key"))
    forks = met.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n"))
    slices = F.floor(F.col("n") / SLICE_TEXTS) + 1
    met = met.join(forks.where("low < high").select("key", slices.alias("slices")), "key")
    met = met.join(texts.select("node", "marks"), "node").withColumn("whole", F.when(F.col("slices") > 1, F.col("key")))
    part = F.xxhash64("key", F.pmod(F.xxhash64("node"), "slices"))
    sliced = met.withColumn("bucket", F.when(F.col("slices") > 1, part).otherwise(F.col("key")))
    step = 1 - forest.threshold
    links = _bucket_links(sliced, forest, max(0.0, 1 - 2 * step - forest.slack)).checkpoint()
    leaders = links.where("whole is not null").select(F.col("a").alias("node"), F.col("whole").alias("bucket"))
    if leaders.isEmpty():
        return links
    leaders = leaders.join(texts, "node").withColumn("whole", F.lit(None).cast("long"))
    return links.union(_bucket_links(leaders, forest, max(0.0, 1 - 3 * step - forest.slack))).checkpoint()


def candidate_groups(texts: DataFrame, forest: Forest) -> DataFrame:
    """Groups that hold all similar texts together: ``node`` and ``root``.

    ``texts`` has one row for each different text, with ``node`` and ``marks``.
    Texts without company at the shortest prefix have none at longer ones and are
    left out first. Then prefixes are shortened from whole paths on. A pair that
    a step misses is likelier found by the next one than missed again, so the
    links still hidden are fewer than those that the last step found: steps end
    once these are a share of all that the wanted recall allows."""
    shortest = forest.prefix()
    met = texts.select("node", F.explode(_paths(forest, shortest)).alias("key"))
    shared = met.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    company = met.join(shared.select("key"), "key", "left_semi").select("node").distinct()
    texts = texts.select("node", "marks").join(company, "node", "left_semi").checkpoint()
    groups = texts.select("node", F.col("node").alias("root")).limit(0)
    total = 0
    for length in range(forest.depth, shortest - 1, -1):
        placed = texts.join(groups, "node", "left").select("node", "marks", F.coalesce("root", "node").alias("group"))
        links = prefix_links(placed, forest, length)
        gained = links.where("gained").agg(F.count_distinct("a")).first()[0]
        known = groups.select(F.col("node").alias("a"), F.col("root").alias("b"))
        groups = connected_groups(links.select("a", "b").union(known))
        total += gained
        if length < forest.depth and gained <= (1 - forest.recall) * total:
            break
    return groups


# A cell of the verification compares about this many texts and characters.
CELL_TEXTS = 1000
CELL_CHARS = 8_000_000


def _similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of shingle sets reach the threshold, as a square matrix."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], column[shared]
    column = np.unique(column, return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        start, end = np.searchsorted(column, [low, low + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[start:end], column[start:end] - low] = 1
        common += held @ held.T
    return common / (sizes[:, None] + sizes[None, :] - common.astype(np.float64)) >= threshold


def verified_links(texts: DataFrame, forest: Forest) -> DataFrame:
    """Count each text's true links within its candidate group, over whole texts.

    ``texts`` has ``node``, ``root`` (the candidate group) and ``text``; rows with
    another text than the node's are left out. A large group is dealt into blocks,
    and each pair of blocks is a cell of its own, so that no task holds a whole
    group. Returns ``node``, ``links`` (partners found in one cell) and ``peer``
    (a text of the same verified group in that cell).
    """

    def verified(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for cell in sorted_groups(batches, "cell"):
            sets, blocks = {}, {}
            for node, block, text in zip(*(cell.column(c) for c in ("node", "block", "text"))):
                node, words = node.as_py(), (text.as_py() or "").split()
                if node not in sets and word_hash(words) == node:
                    sets[node] = np.unique(shingles(hashes.of(words), forest.width))
                    blocks[node] = block.as_py()
            if len(sets) < 2:
                continue
            docs, block = np.array(list(sets)), np.array(list(blocks.values()))
            alike = _similar(list(sets.values()), forest.threshold)
            if cell.column("across")[0].as_py():
                alike &= block[:, None] != block[None, :]
            np.fill_diagonal(alike, False)
            groups = _Union()
            for row in range(len(docs)):
                groups.add()
                for other in np.flatnonzero(alike[row, :row]):
                    groups.join(row, int(other))
            links = alike.sum(axis=1)
            rows = np.flatnonzero(links)
            if len(rows):
                peers = docs[[groups.root(int(row)) for row in rows]]
                columns = [pa.array(docs[rows]), pa.array(links[rows], pa.int64()), pa.array(peers)]
                yield pa.RecordBatch.from_arrays(columns, ["node", "links", "peer"])

    sizes = texts.groupBy("root").agg(F.count("*").alias("n"), F.sum(F.length("text")).alias("chars"))
    blocks = F.ceil(F.greatest(F.col("n") / CELL_TEXTS, F.col("chars") / CELL_CHARS)).cast("int")
    dealt = texts.join(sizes.select("root", blocks.alias("blocks")), "root")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = dealt.select(
        F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other")).alias("cell"),
        (F.col("block") != F.col("other")).alias("across"),
        "block",
        "node",
        "text",
    )
    cells = cells.repartition("cell").sortWithinPartitions("cell")
    return cells.mapInArrow(verified, "node long, links long, peer long")


def near_duplicates(
    docs: DataFrame, forest: Forest = Forest(), doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group texts whose shingle sets have a similarity of at least the threshold.

    Returns one row for each distinct non-null ``doc_id``: ``class_id``, the
    smallest id that it is linked to directly or through others, and
    ``n_links``, the number of different texts at or above the threshold.
    Texts with the same words count as one text, so copies are never paired
    with each other, whatever their number. A text of fewer words than a
    shingle is one shingle. A null text, or one without words, is alone in its
    class. If an id has different texts, all their links hold for it, and
    ``n_links`` is that of the text with the most. Other columns of ``docs`` are
    not read.
    """
    signed = signatures(docs, forest, doc_id, text).checkpoint()
    worded = signed.where("node is not null")
    originals = worded.groupBy("node").agg(F.min("doc").alias("original"), F.min("marks").alias("marks")).checkpoint()
    candidates = candidate_groups(originals, forest).join(originals.select("node", "original"), "node")
    texts = docs.select(F.col(doc_id).cast("long").alias("original"), F.col(text).alias("text")).join(candidates, "original")
    found = verified_links(texts.select("node", "root", "text"), forest).checkpoint()
    # Texts under one id belong together, however different they are.
    several = worded.groupBy("doc").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b")
    several = worded.join(several.select("doc", "a"), "doc").select("a", F.col("node").alias("b"))
    classes = connected_groups(found.select(F.col("node").alias("a"), F.col("peer").alias("b")).union(several))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    placed = originals.select("node", "original").join(classes, "node").join(links, "node", "left").checkpoint()
    least = placed.groupBy("root").agg(F.min("original").alias("class"))
    grouped = placed.join(least, "root").select("node", "class", "links")
    rows = signed.select("doc", "node").join(originals.select("node", "original"), "node", "left").join(grouped, "node", "left")
    return rows.groupBy(F.col("doc").alias("doc_id")).agg(
        F.min(F.coalesce("class", "original", "doc")).alias("class_id"),
        F.max(F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
    )
