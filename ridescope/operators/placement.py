"""Where to station vehicles: k-means sites over ride origins.

Origins are counted per coordinate first, so a facility with a large share of
all rides is one weighted point. Distances are those on a plane, in miles.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Miles in a degree at the latitude of the service area.
LATITUDE_MILES = 69.1
LONGITUDE_MILES = 48.4
SITES = "site int, latitude double, longitude double, rides bigint, mean_miles double"


def place_sites(origins: DataFrame, sites: int = 20, starts: int = 5) -> DataFrame:
    """The best of ``starts`` clusterings of ``latitude`` and ``longitude``.

    Returns one row per site: its number from 1 by ``rides``, position, the
    rides nearest to it, and their mean distance. There are fewer sites where
    fewer different origins exist, and none without origins. Rows with a null
    coordinate take no part."""
    known = origins.dropna(subset=["latitude", "longitude"])
    points = known.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).cast("double").alias("n"))
    points = points.withColumns({"y": F.col("latitude") * LATITUDE_MILES, "x": F.col("longitude") * LONGITUDE_MILES})
    points = VectorAssembler(inputCols=["y", "x"], outputCol="place").transform(points).checkpoint()
    if points.isEmpty():
        return origins.sparkSession.createDataFrame([], SITES)

    def fitted(seed: int):
        return KMeans(k=sites, featuresCol="place", weightCol="n", predictionCol="near", seed=seed, maxIter=200, tol=1e-3).fit(points)

    model = min(map(fitted, range(1, starts + 1)), key=lambda m: m.summary.trainingCost)
    centres = [(k, float(y), float(x)) for k, (y, x) in enumerate(model.clusterCenters())]
    centres = origins.sparkSession.createDataFrame(centres, "near int, site_y double, site_x double")
    miles = F.hypot(F.col("y") - F.col("site_y"), F.col("x") - F.col("site_x"))
    near = model.transform(points).join(F.broadcast(centres), "near").groupBy("near", "site_y", "site_x")
    found = near.agg(F.sum("n").alias("rides"), (F.sum(miles * F.col("n")) / F.sum("n")).alias("mean_miles"))
    return found.select(
        F.row_number().over(Window.orderBy(F.desc("rides"), "near")).alias("site"),
        (F.col("site_y") / LATITUDE_MILES).alias("latitude"),
        (F.col("site_x") / LONGITUDE_MILES).alias("longitude"),
        F.col("rides").cast("bigint").alias("rides"),
        "mean_miles",
    )
