"""Grid points solved from sums equal fits on the rows themselves."""

from __future__ import annotations

import numpy as np
import pytest

from ridescope.operators import grid_search as gs

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def series(spark):
    draw = np.random.default_rng(4)
    x = np.column_stack([draw.integers(0, 40, 300), draw.integers(0, 2, 300), draw.normal(5, 3, 300)]).astype(float)
    y = np.round(x[:, 0] * 0.8 + 6 * x[:, 1] + (x[:, 2] > 6) * 9 + draw.normal(0, 1, 300))
    fold = np.repeat([0, 1], 150)
    rows = spark.createDataFrame([(*map(float, r), float(t), int(k)) for r, t, k in zip(x, y, fold)], "a double, b double, c double, y double, fold int")
    return rows.checkpoint(), x, y, fold


def plain_objective(x, y, w, model, alpha):
    residual = y - x @ w
    return residual @ residual + alpha * w @ w if model == "ridge" else residual @ residual / (2 * len(y)) + alpha * np.abs(w).sum()


@pytest.mark.parametrize("model", ["linear", "ridge", "lasso"])
def test_linear_points(series, model):
    """Each solution is the plain problem's: the best on its training rows."""
    rows, x, y, fold = series
    points = gs.grid_points(gs.GRIDS[model])
    errors = gs.grid_errors(rows, FEATURES, "y", model, points)
    for point, error in zip(points, errors):
        plain = []
        for k in gs.FOLDS:
            train, test, target = x[fold != k], x[fold == k], y[fold != k]
            if model != "linear":
                train, test = (train - train.mean(0)) / train.std(0), (test - train.mean(0)) / train.std(0)
            middle, level = (train.mean(0), target.mean()) if point["intercept"] else (np.zeros(3), 0.0)
            train, test, target = train - middle, test - middle, target - level
            lengths = np.linalg.norm(train, axis=0) if point["unit_length"] else np.ones(3)
            train, test, alpha = train / lengths, test / lengths, point.get("alpha", 0.0)
            if model == "lasso":
                w = np.zeros(3)
                for _ in range(3000):
                    w = w + train.T @ (target - train @ w) / np.linalg.norm(train, 2) ** 2
                    w = np.sign(w) * np.maximum(np.abs(w) - alpha * len(target) / np.linalg.norm(train, 2) ** 2, 0)
            else:
                w = np.linalg.solve(train.T @ train + alpha * np.eye(3), train.T @ target)
            plain.append(np.mean((y[fold == k] - level - test @ w) ** 2))
        assert error == pytest.approx(np.mean(plain) ** 0.5, rel=1e-6)


def plain_tree(x, y, depth, at):
    """Value at each row of ``at`` from a tree grown on rows, best split first."""
    best = (((y - y.mean()) ** 2).sum() - 1e-9, None, None)
    for k in range(x.shape[1]) if depth and len(y) > 1 else ():
        for bound in np.unique(x[:, k])[:-1]:
            low = x[:, k] <= bound
            left = sum(((part - part.mean()) ** 2).sum() for part in (y[low], y[~low]))
            if left < best[0] - 1e-9:
                best = (left, k, bound)
    if best[1] is None:
        return np.full(len(at), y.mean())
    low, low_at, values = x[:, best[1]] <= best[2], at[:, best[1]] <= best[2], np.empty(len(at))
    values[low_at] = plain_tree(x[low], y[low], depth - 1, at[low_at])
    values[~low_at] = plain_tree(x[~low], y[~low], depth - 1, at[~low_at])
    return values


def test_boosting_from_sums_is_boosting_on_rows(series, monkeypatch):
    """With a bin for each value, nothing is lost."""
    monkeypatch.setattr(gs, "BINS", 1000)
    rows, x, y, fold = series
    cells = gs.binned_sums(rows, ["a", "b"], "y", "fold")
    assert cells["n"].sum() == 300
    found = gs.boosted_errors(cells, 1, [1, 4], 0.5, 2, "all")
    x, train, plain = x[:, :2], fold == 0, []
    score = np.full(300, y[train].mean())
    for _ in range(4):
        score += 0.5 * plain_tree(x[train], (y - score)[train], gs.BOOSTED_DEPTH, x)
        plain.append(np.mean((y - score)[~train] ** 2))
    assert found == pytest.approx([plain[0], plain[3]], rel=1e-6)


def test_every_regressor_beats_the_mean(series):
    rows, _, y, _ = series
    for model, grid in gs.GRIDS.items():
        point = gs.grid_points({name: values[:1] for name, values in grid.items()})
        point[0] |= {"trees": 10, "rate": 0.5} if "rate" in grid else {"trees": 10} if "trees" in grid else {}
        assert gs.grid_errors(rows, FEATURES, "y", model, point)[0] < y.std()
