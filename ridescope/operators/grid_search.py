"""Cross-validated grid search over six regressors of a demand series.

Rows carry their fold. Linear grid points need no fit of their own: one pass
sums each fold's products of features and target, from which every penalty and
scaling is solved and its error on the other fold follows. Boosting with squared
loss needs sums too: rows in the same bins of all features get the same
prediction, so their number and their target's sums are all that a round uses.
Forests are fitted by MLlib. Points that need fits run side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridescope.operators import models as md

FOLDS = (0, 1)
# Bins of a feature in boosting.
BINS = 64
BOOSTED_DEPTH = 3

_SHAPES = {"intercept": (True, False), "unit_length": (False, True)}
GRIDS: dict[str, dict[str, tuple]] = {
    "linear": _SHAPES,
    "ridge": {"alpha": (0.01, 0.1, 1, 10, 100)} | _SHAPES,
    "lasso": {"alpha": (0.1, 1, 10, 100)} | _SHAPES,
    "forest": {"trees": (100, 500, 1000), "split_from": (2, 4), "features": ("all", "sqrt")},
    "boosting": {"trees": (100, 1000), "rate": (0.01, 0.1, 1), "split_from": (2, 4), "features": ("all", "sqrt")},
    "adaboost": {"trees": (100, 1000), "rate": (0.01, 0.1, 1)},
}
# Penalized models see features scaled to the training fold's deviation.
STANDARDIZED = ("ridge", "lasso")


def grid_points(grid: dict[str, tuple]) -> list[dict]:
    """All combinations of a grid's values, the last name's values changing first."""
    return [dict(zip(grid, values)) for values in product(*grid.values())]


def params_text(point: dict) -> str:
    return ", ".join(f"{name}={value:g}" if isinstance(value, float) else f"{name}={value}" for name, value in point.items())


# -- linear models -----------------------------------------------------------------


def fold_products(rows: DataFrame, features: list[str], label: str, fold: str) -> dict[int, np.ndarray]:
    """Per fold, the matrix of summed products of (1, features, label) with itself."""
    columns = [F.lit(1.0), *(F.col(c).cast("double") for c in (*features, label))]
    size = len(columns)
    sums = [F.sum(columns[a] * columns[b]) for a in range(size) for b in range(size) if a <= b]
    upper, found = np.triu_indices(size), {}
    for number, *values in rows.groupBy(fold).agg(*sums).collect():
        matrix = np.zeros((size, size))
        matrix[upper] = values
        found[number] = matrix + np.triu(matrix, 1).T
    return found


def solve_linear(sums: np.ndarray, model: str, alpha: float = 0.0, intercept: bool = True, unit_length: bool = False) -> np.ndarray:
    """Coefficients (intercept first) from the training rows' summed products.

    Ridge adds ``alpha * |w|^2`` to the squared errors' sum, lasso
    ``alpha * |w|_1`` to half their mean."""
    n, means = sums[0, 0], sums[0, 1:] / sums[0, 0]
    deviations = np.sqrt(np.maximum(np.diag(sums)[1:-1] / n - means[:-1] ** 2, 0))
    # What is taken off the columns and what they are divided by.
    standard = model in STANDARDIZED
    scale = np.where(standard & (deviations > 0), deviations, 1.0)
    shift = means.copy() if intercept else np.append(means[:-1] if standard else np.zeros(len(scale)), 0.0)
    centred = sums[1:, 1:] - n * (np.outer(means, shift) + np.outer(shift, means) - np.outer(shift, shift))
    divisor = np.append(scale, 1.0)
    gram = centred / np.outer(divisor, divisor)
    if unit_length:
        lengths = np.sqrt(np.diag(gram)[:-1])
        lengths[lengths == 0] = 1
        scale, divisor = scale * lengths, np.append(lengths, 1.0)
        gram = gram / np.outer(divisor, divisor)
    xx, xy = gram[:-1, :-1], gram[:-1, -1]
    if model == "lasso":
        w = np.zeros(len(xy))
        for _ in range(10_000):
            before = w.copy()
            for k in np.flatnonzero(np.diag(xx) > 0):
                rest = xy[k] - xx[k] @ w + xx[k, k] * w[k]
                w[k] = np.sign(rest) * max(abs(rest) - n * alpha, 0) / xx[k, k]
            if np.abs(w - before).max() <= 1e-12 * max(np.abs(w).max(), 1e-300):
                break
    else:
        w = np.linalg.lstsq(xx + alpha * np.eye(len(xy)), xy, rcond=None)[0]
    w = w / scale
    return np.append(shift[-1] - w @ shift[:-1], w)


def linear_error(sums: np.ndarray, coefficients: np.ndarray) -> float:
    """Mean squared error on the rows behind ``sums``."""
    residual = np.append(-coefficients, 1.0)
    return float(max(residual @ sums @ residual, 0) / sums[0, 0])


def _linear_points(rows: DataFrame, features: list[str], label: str, fold: str, model: str, points: list[dict]) -> list[float]:
    sums = fold_products(rows, features, label, fold)

    def error(point: dict) -> float:
        return float(np.mean([linear_error(sums[k], solve_linear(sums[1 - k], model, **point)) for k in FOLDS]))

    return [error(point) for point in points]


# -- tree ensembles ----------------------------------------------------------------


def binned_sums(rows: DataFrame, features: list[str], label: str, fold: str) -> pd.DataFrame:
    """Number of rows, sum and squared sum of the target per fold and bins.

    At most ``BINS`` quantile bins for each feature bound the result."""
    steps = [k / BINS for k in range(1, BINS)]
    cuts = rows.agg(*(F.percentile_approx(F.col(c).cast("double"), steps) for c in features)).first()
    y = F.col(label).cast("double")

    def bin_of(column: str, bounds: list[float]) -> Column:
        return F.size(F.filter(F.lit(sorted(set(bounds))), lambda bound: bound <= F.col(column)))

    bins = [bin_of(c, cut).alias(f"b{k}") for k, (c, cut) in enumerate(zip(features, cuts))]
    return rows.groupBy(F.col(fold).alias("fold"), *bins).agg(F.count(y).alias("n"), F.sum(y).alias("y"), F.sum(y * y).alias("yy")).toPandas()


def tree_from_sums(bins: np.ndarray, n: np.ndarray, total: np.ndarray, depth: int, split_from: int = 2, tried: int | None = None, draw=None) -> np.ndarray:
    """Each cell's value in a regression tree grown from the cells' sums.

    ``bins`` holds a row for each cell and a column for each feature. A node is
    split if it has ``split_from`` rows; ``tried`` features, drawn anew for each
    node, may split it. Cells without rows (``n`` 0) still get their leaf's value."""
    rows, whole = n.sum(), total.sum()
    best, mean = (whole**2 / max(rows, 1) * (1 + 1e-12), None, 0), whole / max(rows, 1)
    if not depth or rows < split_from:
        return np.full(len(n), mean)
    places = range(bins.shape[1]) if tried is None else draw.permutation(bins.shape[1])[:tried]
    for place in places:
        below = np.cumsum(np.bincount(bins[:, place], n))[:-1]
        part = np.cumsum(np.bincount(bins[:, place], total))[:-1]
        usable = (below > 0) & (below < rows)
        if usable.any():
            below, part = np.where(usable, below, 1), np.where(usable, part, 0)
            gains = np.where(usable, part**2 / below + (whole - part) ** 2 / np.maximum(rows - below, 1), 0)
            if gains.max() > best[0]:
                best = (gains.max(), place, int(gains.argmax()))
    _, place, cut = best
    if place is None:
        return np.full(len(n), mean)
    low, values = bins[:, place] <= cut, np.empty(len(n))
    for side in (low, ~low):
        values[side] = tree_from_sums(bins[side], n[side], total[side], depth - 1, split_from, tried, draw)
    return values


def boosted_errors(cells: pd.DataFrame, fold: int, sizes: list[int], rate: float, split_from: int, features: str) -> list[float]:
    """Mean squared error on ``fold`` after each of ``sizes`` rounds on the other rows."""
    bins = cells.filter(regex=r"^b\d").to_numpy()
    n, y, yy = (cells[c].to_numpy(float) for c in ("n", "y", "yy"))
    train, test = cells["fold"].to_numpy() != fold, cells["fold"].to_numpy() == fold
    fit_n, fit_y = np.where(train, n, 0), np.where(train, y, 0)
    tried = None if features == "all" else max(int(bins.shape[1] ** 0.5), 1)
    draw, errors = np.random.default_rng(md.SEED), []
    score = np.full(len(n), fit_y.sum() / max(fit_n.sum(), 1))
    for size in range(1, max(sizes) + 1):
        score += rate * tree_from_sums(bins, fit_n, fit_y - fit_n * score, BOOSTED_DEPTH, split_from, tried, draw)
        if size in sizes:
            errors.append(float((yy - 2 * score * y + n * score**2)[test].sum() / n[test].sum()))
    return errors


def boosting_errors(
    rows: DataFrame, features: list[str], label: str, fold: str, points: list[dict], scored: tuple[int, ...] = FOLDS
) -> list[float]:
    """Mean squared error of each point over the ``scored`` folds.

    A larger ensemble's first rounds are the smaller one, so sizes share a fit;
    each fit is a task that reads sums only."""
    cells = binned_sums(rows, features, label, fold)
    kinds = sorted({tuple(v for k, v in p.items() if k != "trees") for p in points})
    sizes = sorted({p["trees"] for p in points})

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for kind, k in zip(batch["kind"], batch["fold"]):
                yield pd.DataFrame({"kind": kind, "trees": sizes, "mse": boosted_errors(cells, k, sizes, *kinds[kind])})

    fits = [(kind, k) for kind in range(len(kinds)) for k in scored]
    spark = rows.sparkSession
    parallel = spark.createDataFrame(spark.sparkContext.parallelize(fits, len(fits)), "kind int, fold int")
    errors = parallel.mapInPandas(fitted, "kind int, trees int, mse double").groupBy("kind", "trees").agg(F.avg("mse")).collect()
    by_point = {(kinds[kind], trees): mse for kind, trees, mse in errors}
    return [by_point[tuple(v for k, v in p.items() if k != "trees"), p["trees"]] for p in points]


def _vectors(rows: DataFrame, features: list[str], label: str, fold: str) -> DataFrame:
    doubles = rows.select(*(F.col(c).cast("double").alias(c) for c in features), F.col(label).cast("double").alias("label"), F.col(fold).alias("fold"))
    return md.assemble(list(features)).transform(doubles).select("features", "label", "fold").checkpoint()


def _mse(scored: DataFrame) -> float:
    return scored.agg(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).first()[0]


def _side_by_side(rows: DataFrame, fits: list, run) -> list:
    with ThreadPoolExecutor(max_workers=8) as pool:
        return list(pool.map(inheritable_thread_target(rows.sparkSession)(run), fits))


def _forest_points(rows: DataFrame, features: list[str], label: str, fold: str, points: list[dict]) -> list[float]:
    """A leaf holds half as many rows, at least, as a node needs to be split."""
    vectors = _vectors(rows, features, label, fold)

    def error(fit: tuple[dict, int]) -> float:
        point, k = fit
        forest = md.tree_regressor("forest", point["trees"]).setMinInstancesPerNode(point["split_from"] // 2)
        forest = forest.setFeatureSubsetStrategy(point["features"]).setFeaturesCol("features").setLabelCol("label")
        return _mse(forest.fit(vectors.where(F.col("fold") != k)).transform(vectors.where(F.col("fold") == k)))

    errors = _side_by_side(rows, [(p, k) for p in points for k in FOLDS], error)
    return [float(np.mean(errors[2 * i : 2 * i + 2])) for i in range(len(points))]


def _adaboost_points(rows: DataFrame, features: list[str], label: str, fold: str, points: list[dict]) -> list[float]:
    vectors = _vectors(rows, features, label, fold)
    sizes, rates = sorted({p["trees"] for p in points}), sorted({float(p["rate"]) for p in points})

    def errors(k: int) -> dict[tuple[int, float], float]:
        models = md.fit_adaboost_regressors(vectors.where(F.col("fold") != k), max(sizes), rates)
        test = vectors.where(F.col("fold") == k)
        return {(n, r): _mse(models[r].first(n).transform(test)) for n in sizes for r in rates}

    found = _side_by_side(rows, list(FOLDS), errors)
    return [float(np.mean([f[p["trees"], float(p["rate"])] for f in found])) for p in points]


def grid_errors(rows: DataFrame, features: list[str], label: str, model: str, points: list[dict], fold: str = "fold") -> list[float]:
    """Root of the mean over two folds of the mean squared error, per grid point.

    ``model`` is one of ``GRIDS``; ``fold`` is 0 or 1. Each fold is scored by a
    model of the other fold's rows."""
    if model in ("linear", "ridge", "lasso"):
        errors = _linear_points(rows, features, label, fold, model, points)
    else:
        search = {"forest": _forest_points, "boosting": boosting_errors, "adaboost": _adaboost_points}[model]
        errors = search(rows, features, label, fold, points)
    return [error**0.5 for error in errors]
