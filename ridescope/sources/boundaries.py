"""ZIP boundary shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOUNDARY_TABLE = "zip_boundaries"


def boundary_shapes(features: DataFrame) -> DataFrame:
    """One row per boundary feature: id, integer ZIP (NULL unless five
    digits), post-office name and the geometry text as given."""
    code = F.col("properties.ZIPCODE")
    return features.select(
        "feature_id",
        F.when(code.rlike(r"^[0-9]{5}$"), code.cast("int")).alias("Zip"),
        F.col("properties.PO_NAME").alias("PO_NAME"),
        "geometry",
    )


def read_zip_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boundary features from ``<data_dir>/zip_boundaries.parquet``."""
    return boundary_shapes(spark.read.parquet(f"{data_dir}/{BOUNDARY_TABLE}.parquet"))


def read_geojson_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """Boundary features from a GeoJSON feature collection file.

    Geometry nesting depth differs between Polygon and MultiPolygon, so the
    geometry is kept as JSON text."""
    schema = (
        "features array<struct<id: bigint, type: string, "
        "properties: struct<ZIPCODE: string, PO_NAME: string, SHAPE_AREA: double>, geometry: string>>"
    )
    raw = spark.read.schema(schema).option("multiLine", True).json(path)
    feats = raw.select(F.posexplode("features").alias("pos", "f"))
    return boundary_shapes(
        feats.select(
            F.coalesce(F.col("f.id"), F.col("pos").cast("bigint")).alias("feature_id"),
            F.col("f.type").alias("feature_kind"),
            F.col("f.properties").alias("properties"),
            F.col("f.geometry").alias("geometry"),
        )
    )
