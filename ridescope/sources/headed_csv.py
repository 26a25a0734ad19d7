"""Folders of CSV files whose headers differ, read as one table by column name.

Spark's own reader takes the columns of all files from one header. Here the
first line of each file goes into a catalogue, a table of the files and the
places at which they hold the wanted columns. All files are then read by place
in a single scan and joined with the catalogue, so neither headers nor paths
are gathered anywhere, whatever the number of files and layouts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The file's own name, without its folders, in the result.
FILE_NAME = "_file_name"
# Files in a catalogue that is sent to every task; a longer one is joined by shuffling.
BROADCAST_FILES = 50_000


def file_layouts(spark: SparkSession, folders: str | list[str], columns: list[str]) -> DataFrame:
    """``path`` of each file, its ``width``, and ``places`` of the columns in it.

    A header is a file's first line. Names may stand in quotation marks but hold
    no commas; a column that the file lacks has place 0."""
    lines = spark.read.option("recursiveFileLookup", True).text(folders)
    lines = lines.select("value", F.expr("_metadata.file_path").alias("path"), F.expr("_metadata.file_block_start").alias("block"))
    # Within a block, lines are numbered in order.
    first = lines.where("block = 0").withColumn("line", F.monotonically_increasing_id())
    headers = first.groupBy("path").agg(F.min_by("value", "line").alias("header"))
    names = F.transform(F.split(F.translate("header", '"\r\ufeff', ""), ","), F.trim)
    places = F.array(*[F.array_position("names", c).cast("int") for c in columns])
    return headers.select("path", names.alias("names")).select("path", F.size("names").alias("width"), places.alias("places"))


def read_headed_csv(spark: SparkSession, folders: str | list[str], columns: list[str]) -> DataFrame:
    """The wanted columns of all CSV files below ``folders``, as text.

    One row per record; fields may hold line breaks, commas and doubled
    quotation marks. Empty fields are NULL, and so is a column that a file
    lacks. ``FILE_NAME`` is the name of the record's file."""
    layouts = file_layouts(spark, folders, columns).checkpoint()
    files, width = layouts.agg(F.count("*"), F.max("width")).first()
    cells = [f"cell{k}" for k in range(width or 1)]
    reader = spark.read.schema(", ".join(f"{c} string" for c in cells))
    reader = reader.options(header=True, multiLine=True, escape='"', recursiveFileLookup=True)
    records = reader.csv(folders).select(F.array(*cells).alias("cells"), F.expr("_metadata.file_path").alias("path"))
    known = F.broadcast(layouts) if files <= BROADCAST_FILES else layouts
    found = records.join(known, "path")
    name = F.url_decode(F.regexp_replace(F.regexp_extract("path", r"([^/]+)$", 1), r"\+", "%2B"))
    picked = [F.nullif(F.get("cells", F.get("places", F.lit(k)) - 1), F.lit("")).alias(c) for k, c in enumerate(columns)]
    return found.select(*picked, name.alias(FILE_NAME))
