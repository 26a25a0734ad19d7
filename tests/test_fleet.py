"""Vehicles on the road, and late cancellations by note topic."""

from __future__ import annotations

import datetime as dt
import math

from ridescope.operators.fleet import vehicles_on_road


def at(hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, 9, hour, minute)


def test_a_vehicle_is_free_at_the_minute_its_ride_ends(spark):
    rides = [
        (at(8, 10), at(9, 30)),
        (at(8, 40), at(8, 50)),
        (at(8, 50), at(8, 55)),
        (at(9, 30), at(11, 5)),
        (at(11, 10), at(11, 20)),
        (at(11, 20), at(11, 20)),
        (at(12), None),
        (None, at(12)),
    ]
    found = vehicles_on_road(spark.createDataFrame(rides, "started_datetime timestamp, completed_datetime timestamp"))
    assert sorted(map(tuple, found.collect())) == [(at(8), 3, 2, at(8, 40)), (at(9), 1, 1, at(9)), (at(11), 1, 1, at(11))]
