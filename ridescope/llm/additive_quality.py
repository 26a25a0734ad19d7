"""Text quality from a generalised additive model with pairwise interactions.

A text's score is a sum of table entries, one for each measure of the text and
one for each of some pairs of measures, turned into a probability. The tables
are grown by boosting: one measure after the other, in cycles, gets a shallow
tree fitted to what is still unexplained, and the tree's leaves are added to the
measure's table. Pairs follow when the single measures are done.

Spark fits several bags of the labelled sample side by side; the model is their
mean. Scoring measures each text once, finds the bins, and adds table entries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridescope.llm.words import shingles

# Labelled documents that the model is fitted on, at most.
SAMPLE_ROWS = 20_000
BAGS, BAG_SHARE = 6, 0.85
# Bins of a measure, boosting cycles over all tables, and the step of each tree.
BINS, CYCLES, RATE = 32, 150, 0.1
# Pairs of measures that each bag picks, and the depth of its trees.
PAIRS, DEPTH = 6, 2
# Weight of a leaf towards zero, which also keeps small leaves from certainty.
SHRINKAGE = 2.0

MEASURES = (
    "characters",
    "words",
    "lines",
    "word_length",
    "upper_share",
    "digit_share",
    "symbol_share",
    "mark_share",
    "foreign_share",
    "different_words",
    "commonest_word",
    "repeated_runs",
    "repeated_lines",
    "wordless_tokens",
)
_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "symbol": b"#*$%&|<>@^~=+_/\\{}[]`",
    "mark": b".,;:!?'\"()-",
    "foreign": bytes(range(128, 256)),
}
_KIND_OF_BYTE = np.array([[b in kind for kind in _KINDS.values()] for b in range(256)], float)
_NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha() and not chr(b).isspace())


def measure(text: str | None) -> list[float]:
    """The ``MEASURES`` of a whole text; all zero without words."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * len(MEASURES)
    upper, lower, digit, symbol, mark, foreign = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _KIND_OF_BYTE
    signs, counts = sum(map(len, words)), Counter(words)
    runs = shingles(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), 3)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return [
        np.log1p(len(raw)),
        np.log1p(len(words)),
        np.log1p(len(lines)),
        signs / len(words),
        upper / max(upper + lower, 1),
        digit / signs,
        symbol / signs,
        mark / signs,
        foreign / signs,
        len(counts) / len(words) ** 0.8,
        max(counts.values()) / len(words),
        1 - len(np.unique(runs)) / len(runs),
        1 - len(set(lines)) / len(lines),
        1 - len(raw.translate(None, _NO_LETTERS).split()) / len(words),
    ]


def _measured(texts: pd.Series) -> np.ndarray:
    return np.array([measure(t) for t in texts], float).reshape(len(texts), len(MEASURES))


@dataclass
class AdditiveModel:
    """Inner bin bounds of each measure, and tables by the measures they rest on."""

    bounds: list[np.ndarray]
    base: float
    tables: dict[tuple[int, ...], np.ndarray]

    def score(self, measures: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of measures."""
        bins = binned(measures, self.bounds)
        total = np.full(len(measures), self.base)
        for places, table in self.tables.items():
            total += table[tuple(bins[p] for p in places)]
        return 1 / (1 + np.exp(-total))


def binned(measures: np.ndarray, bounds: list[np.ndarray]) -> list[np.ndarray]:
    """The bin of each row in each measure."""
    return [np.searchsorted(b, column, side="right") for b, column in zip(bounds, measures.T)]


def shallow_tree(slope: np.ndarray, weight: np.ndarray, depth: int) -> tuple[np.ndarray, float]:
    """A tree over the cells of a table of one or two measures.

    ``slope`` and ``weight`` are each cell's sums of first and second
    derivatives. Returns the leaf value of each cell and the fit's gain.
    """
    total, mass = slope.sum(), weight.sum() + SHRINKAGE
    best = (total**2 / mass, 0, 0)
    for axis in range(slope.ndim) if depth else ():
        others = tuple(a for a in range(slope.ndim) if a != axis)
        low, low_mass = np.cumsum(slope.sum(axis=others))[:-1], np.cumsum(weight.sum(axis=others))[:-1]
        gains = low**2 / (low_mass + SHRINKAGE) + (total - low) ** 2 / (mass - low_mass)
        if len(gains) and gains.max() > best[0] * (1 + 1e-9) + 1e-12:
            best = (gains.max(), axis, int(gains.argmax()) + 1)
    if not best[2]:
        return np.full(slope.shape, total / mass), best[0]
    _, axis, cut = best
    halves = [shallow_tree(s, w, depth - 1) for s, w in zip(np.split(slope, [cut], axis), np.split(weight, [cut], axis))]
    return np.concatenate([values for values, _ in halves], axis), sum(gain for _, gain in halves)


def _boosted(measures: np.ndarray, labels: np.ndarray, bounds: list[np.ndarray]) -> tuple[float, dict[tuple[int, ...], np.ndarray]]:
    """Base value and tables of one bag: single measures in cycles, then pairs."""
    bins, sizes = binned(measures, bounds), [len(b) + 1 for b in bounds]
    base = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    total, tables = np.full(len(labels), base), {}

    def tree(places: tuple[int, ...]) -> tuple[np.ndarray, float, np.ndarray]:
        shape = tuple(sizes[p] for p in places)
        cells = np.ravel_multi_index(tuple(bins[p] for p in places), shape)
        chance = 1 / (1 + np.exp(-total))
        slope = np.bincount(cells, labels - chance, np.prod(shape)).reshape(shape)
        weight = np.bincount(cells, chance * (1 - chance), np.prod(shape)).reshape(shape)
        values, gain = shallow_tree(slope, weight, DEPTH)
        return values, gain, cells

    def grow(kinds: list[tuple[int, ...]]) -> None:
        for _ in range(CYCLES):
            for places in kinds:
                values, _, cells = tree(places)
                tables[places] = tables.get(places, 0) + RATE * values
                total[:] += RATE * values.ravel()[cells]

    count = range(len(bounds))
    grow([(p,) for p in count])
    pairs = [(a, b) for a in count for b in count if a < b]
    grow(sorted(pairs, key=lambda pair: -tree(pair)[1])[:PAIRS])
    return base, tables


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text") -> AdditiveModel:
    """Fit the model on labelled documents, at most ``SAMPLE_ROWS`` of them.

    ``labels`` has an id and a label of 0 or 1; rows with a null in either teach
    nothing. The sample is drawn by a hash of the id, so it is the same in every
    run. Repeated ids count as often as they occur. Without any labelled
    document, every text scores one half.
    """
    spark = docs.sparkSession
    known = labels.where(F.col(label).isNotNull()).select(F.col(doc_id).alias("id"), F.col(label).cast("double").alias("y"))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    # Ids first: only the drawn documents' texts are read through.
    drawn = known.join(texts.select("id"), "id", "left_semi").orderBy(F.xxhash64("id"), "y").limit(SAMPLE_ROWS)

    @F.pandas_udf("array<double>")
    def measures(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(list(_measured(batch)))

    sample = texts.join(F.broadcast(drawn.checkpoint()), "id").select("id", "y", measures("text").alias("x")).checkpoint()
    steps = [k / BINS for k in range(1, BINS)]
    cuts = [F.percentile_approx(F.col("x")[k], steps).alias(name) for k, name in enumerate(MEASURES)]
    bounds = [np.unique(np.array(cut or [], float)) for cut in sample.agg(*cuts).first()]

    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        base, tables = _boosted(np.vstack(rows["x"].to_numpy()), rows["y"].to_numpy(), bounds)
        found = [([], [base])] + [(list(places), table.ravel()) for places, table in tables.items()]
        return pd.DataFrame(found, columns=["places", "cells"])

    bags = sample.withColumn("bag", F.explode(F.sequence(F.lit(0), F.lit(BAGS - 1))))
    in_bag = F.pmod(F.xxhash64("id", "bag"), F.lit(1000)) < 1000 * BAG_SHARE
    fits = bags.where(in_bag).groupBy("bag").applyInPandas(fitted, "places array<int>, cells array<double>").collect()
    base, tables = 0.0, {}
    for places, cells in fits:
        if places:
            shape = [len(bounds[p]) + 1 for p in places]
            tables[tuple(places)] = tables.get(tuple(places), 0) + np.reshape(cells, shape) / BAGS
        else:
            base += cells[0] / BAGS
    return AdditiveModel(bounds, base, tables)


def score_quality(docs: DataFrame, model: AdditiveModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add the probability that a text is good, from 0 to 1.

    Whole texts are measured. A null text counts as empty, and an empty one gets
    the score that the model has for texts without words. All rows stay; other
    columns do not matter, but one named like ``score`` is replaced.
    """

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.score(_measured(batch)))

    return docs.withColumn(score, scored(text))
