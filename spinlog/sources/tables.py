"""Readers for the airplay tables, always with explicit schemas.

A table folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LANDING = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("fetch_id", T.StringType()),
    T.StructField("fetched_at", T.LongType()),
    T.StructField("window_start", T.LongType()),
    T.StructField("window_end", T.LongType()),
    T.StructField("body", T.StringType()),
])

SNAPSHOTS = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("data", T.StringType()),
])

STATIONS = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("backfill_from", T.DateType()),
])

CHART_SPECS = T.StructType([
    T.StructField("spec_no", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("station", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("tiebreak", T.BooleanType()),
    T.StructField("candidate_limit", T.IntegerType()),
    T.StructField("size", T.IntegerType()),
])

TRACK_CATALOG = T.StructType([
    T.StructField("song_id", T.StringType()),
    T.StructField("artist", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("popularity", T.LongType()),
])

TRACK_CACHE = T.StructType([
    T.StructField("song_id", T.StringType()),
    T.StructField("artist_key", T.StringType()),
    T.StructField("song_key", T.StringType()),
])

PLAYLISTS = T.StructType([
    T.StructField("pos", T.LongType()),
    T.StructField("playlist_id", T.StringType()),
    T.StructField("name", T.StringType()),
])

SCHEMAS = {
    "landing": LANDING,
    "snapshots": SNAPSHOTS,
    "stations": STATIONS,
    "chart_specs": CHART_SPECS,
    "track_catalog": TRACK_CATALOG,
    "track_cache": TRACK_CACHE,
    "playlists": PLAYLISTS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a table folder with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class TableFolder:
    """Lazy access to the tables of one folder: ``TableFolder(spark, path).snapshots``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
