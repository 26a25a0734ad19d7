"""Location expressions: ZIP extraction, great-circle distance, grid cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in miles used for haversine distances.
EARTH_RADIUS_MILES = 3959.0

# City centre used for the distance-to-centre feature (latitude, longitude).
CITY_CENTRE = (45.5122, -122.6587)

# A ZIP is a run of exactly five digits between two other characters. Matches
# don't overlap, so one separator can't serve two runs; the last match wins.
ZIP_PATTERN = r"[^0-9]([0-9]{5})[^0-9]"


def extract_zip(address: Column, pattern: str = ZIP_PATTERN) -> Column:
    """Integer ZIP of a free-text address, 0 when none is found."""
    runs = F.regexp_extract_all(F.coalesce(address, F.lit("")), F.lit(pattern), 1)
    return F.coalesce(F.try_element_at(runs, F.lit(-1)).cast("int"), F.lit(0))


def haversine_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle miles between two points given in degrees.

    NULL if any coordinate is NULL."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.sin(dlat / 2) * F.sin(dlat / 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(
        dlon / 2
    ) * F.sin(dlon / 2)
    return F.lit(EARTH_RADIUS_MILES) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def grid_cell(coord: Column, cell_size: float) -> Column:
    """Index of the equal-size grid cell holding a coordinate."""
    return F.floor(coord / F.lit(cell_size)).cast("bigint")
