"""Readers: headed CSV exports round-trip to the same clean rides; GeoJSON
boundaries load one row per feature."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from ridescope.operators.lifecycle import CLEAN_COLUMNS, clean_rides
from ridescope.sources.boundaries import read_geojson_boundaries
from ridescope.sources.extracts import ingest_ride_extracts, read_extract_csv, read_extract_tables, typed_exports
from tests.conftest import rows_of_spark


def test_csv_round_trip(spark, sf001):
    folder = tempfile.mkdtemp(prefix="extract-csv-")
    for table in ("ride_extract", "ride_extract_legacy"):
        raw = spark.read.parquet(f"{sf001}/{table}.parquet")
        text = raw.select(*[F.col(c).cast("string").alias(c) for c in raw.columns])
        text.write.mode("overwrite").option("header", True).option("escape", '"').csv(f"{folder}/{table}")
    from_csv = clean_rides(ingest_ride_extracts(read_extract_csv(spark, [f"{folder}/ride_extract", f"{folder}/ride_extract_legacy"])))
    from_parquet = clean_rides(ingest_ride_extracts(read_extract_tables(spark, sf001)))
    assert rows_of_spark(from_csv.select(*CLEAN_COLUMNS)) == rows_of_spark(from_parquet.select(*CLEAN_COLUMNS))


def test_geojson_boundaries(spark):
    # A made-up two-feature collection: one Polygon, one MultiPolygon.
    collection = {
        "type": "FeatureCollection",
        "features": [
            {"type": "Feature", "id": 1, "properties": {"ZIPCODE": "97201", "PO_NAME": "A", "SHAPE_AREA": 1.5},
             "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}},
            {"type": "Feature", "id": 2, "properties": {"ZIPCODE": "9720", "PO_NAME": "B", "SHAPE_AREA": None},
             "geometry": {"type": "MultiPolygon", "coordinates": [[[[0, 0], [2, 0], [2, 2], [0, 0]]]]}},
        ],
    }
    path = tempfile.mkdtemp(prefix="zips-") + "/zips.geojson"
    with open(path, "w") as fh:
        json.dump(collection, fh)
    rows = {r.feature_id: r for r in read_geojson_boundaries(spark, path).collect()}
    assert rows[1].Zip == 97201 and rows[1].PO_NAME == "A"
    assert rows[2].Zip is None
    assert json.loads(rows[2].geometry)["type"] == "MultiPolygon"
    assert json.loads(rows[1].geometry)["coordinates"][0][1] == [1, 0]


def test_csv_files_of_different_layouts_in_one_folder(spark):
    """Made-up exports: other column orders, missing columns, odd names, and
    fields with line breaks, commas, quotation marks and outer white space."""
    folder = tempfile.mkdtemp(prefix="csv exports+")
    files = {
        "one day+1.csv": 'rideId,status,toLogitude,rideNotes\n1,Completed,-122.5,"two\nlines, ""quoted"" "\n2,rideId,N/A, \n',
        "two%20.csv": '"finalCost","pickupTime","rideId","pickupDate"\r\n7.5,8:05,3,3/9/2024\r\n,25:00,x,3/9/2024\r\n',
        "header only.csv": "rideId,status\n",
    }
    for name, text in files.items():
        with open(f"{folder}/{name}", "w", newline="") as file:
            file.write(text)
    found = typed_exports(spark, folder)
    rows = found.select("extract_file", "rideId", "status", "toLongitude", "rideNotes", "finalCost", "pickup_datetime")
    assert sorted(map(tuple, rows.collect()), key=repr) == [
        ("one day+1.csv", 1, "Completed", -122.5, 'two\nlines, "quoted" ', None, None),
        ("one day+1.csv", 2, "rideId", None, " ", None, None),
        ("two%20.csv", 3, None, None, None, 7.5, dt.datetime(2024, 3, 9, 8, 5)),
        ("two%20.csv", None, None, None, None, None, None),
    ]
    assert not {"patientLastName", "patientPhoneNumber", "careCost"} & set(found.columns)
