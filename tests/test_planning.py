"""Vehicle sites, forecasts by area and lead time, and the nightly scoring run."""

from __future__ import annotations

import numpy as np
import pytest

from ridescope.operators.demand import daily_demand
from ridescope.operators.placement import LATITUDE_MILES, LONGITUDE_MILES, place_sites


def test_sites_lie_amid_their_rides(spark):
    draw = np.random.default_rng(3)
    middles = [(25.7, -80.2), (25.9, -80.3), (26.2, -80.1)]
    points = [(float(m[0] + a / 500), float(m[1] + b / 500)) for m, n in zip(middles, (90, 60, 30)) for a, b in draw.normal(size=(n, 2))]
    points += [(25.7, -80.2)] * 500 + [(None, -80.2)]
    got = place_sites(spark.createDataFrame(points, "latitude double, longitude double"), 3).orderBy("site").collect()
    assert [(r["site"], r["rides"]) for r in got] == [(1, 590), (2, 60), (3, 30)]
    own = np.array(points[90:150])
    assert (got[1]["latitude"], got[1]["longitude"]) == pytest.approx(tuple(own.mean(axis=0)), abs=1e-4)
    away = (own - own.mean(axis=0)) * [LATITUDE_MILES, LONGITUDE_MILES]
    assert got[1]["mean_miles"] == pytest.approx(np.hypot(*away.T).mean(), abs=1e-3)


def test_few_and_no_origins(spark):
    kind = "latitude double, longitude double"
    got = place_sites(spark.createDataFrame([(25.0, -80.0)] * 4 + [(26.0, -80.0)], kind)).orderBy("site").collect()
    assert [(r["site"], r["rides"], r["mean_miles"]) for r in got] == [(1, 4, 0.0), (2, 1, 0.0)]
    assert place_sites(spark.createDataFrame([], kind)).count() == 0


def penalized_error(clean, lead, alpha):
    """Test error of the daily forecast, fitted by plain coordinate descent."""
    rows = daily_demand(clean, lead).orderBy("pickup_day").select("pickup_day", "exp_Completed", "weekend", "Completed").collect()
    past = np.array([str(r[0]) <= "2024-05-09" for r in rows])
    x, y = np.array([r[1:3] for r in rows], float), np.array([r[3] for r in rows], float)
    x = (x - x[past].mean(axis=0)) / x[past].std(axis=0)
    weights, middle = np.zeros(2), y[past].mean()
    for k in [0, 1] * 500:
        left = y[past] - middle - x[past] @ weights + x[past, k] * weights[k]
        pull = x[past, k] @ left / past.sum()
        weights[k] = np.sign(pull) * max(abs(pull) - alpha, 0)
    return float(np.sqrt(np.mean((middle + x[~past] @ weights - y[~past]) ** 2)))
