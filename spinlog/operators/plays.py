"""Flatten stored day documents into play rows and de-duplicate them.

A play is (station, artist, song, play_time).  A station's document shape
follows its feed type in ``stations``: clock stations store
``{"data": {"songs": [{artist_name, song_name, last_played}]}}`` and range
stations store the range response ``{"events": [{id, artist, title}]}``.
Unusable documents (NULL, truncated, wrong shape) give no plays.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlog.functions.documents import clock_songs, whole_number, range_events

PLAY_COLUMNS = ["station", "artist", "song", "play_time"]
PLAY_SCHEMA = "station string, artist string, song string, play_time long"
FEEDS = ("clock", "range")
# Documents, each a station's day, whose plays one task looks through for repeats.
TASK_DOCUMENTS = 1000


def stations_of_feed(stations: DataFrame, feed: str) -> DataFrame:
    return stations.where(F.col("feed") == feed).select("station")


def clock_snapshot_plays(snapshots: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per song entry of clock-station documents, repeats kept."""
    docs = snapshots.join(stations_of_feed(stations, "clock"), "station", "left_semi")
    return (docs
            .select("station", "day", F.explode(clock_songs(F.col("data"))).alias("e"))
            .select("station", "day",
                    F.col("e.artist_name").alias("artist"),
                    F.col("e.song_name").alias("song"),
                    F.col("e.last_played").alias("play_time")))


def range_events_unfiltered(docs: DataFrame, text_col: str = "data") -> DataFrame:
    """Every event element of range documents, before the blank-title filter."""
    return (docs
            .select("station", "day", F.explode(range_events(F.col(text_col))).alias("e"))
            .select("station", "day",
                    F.col("e.artist").alias("artist"),
                    F.col("e.title").alias("song"),
                    whole_number(F.col("e.id")).alias("play_time")))


def blank_title_filter(events: DataFrame) -> DataFrame:
    """Drop events whose title is NULL, missing or empty; spaces-only titles stay."""
    return events.where(F.col("song").isNotNull() & (F.col("song") != ""))


def range_snapshot_plays(snapshots: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per titled event of range-station documents, repeats kept."""
    docs = snapshots.join(stations_of_feed(stations, "range"), "station", "left_semi")
    return blank_title_filter(range_events_unfiltered(docs))


def snapshot_plays(snapshots: DataFrame, stations: DataFrame) -> DataFrame:
    """Plays of both feed shapes with their snapshot day, before de-duplication.

    Each document is read once and parsed by its station's feed.
    """
    feeds = stations.where(F.col("feed").isin(*FEEDS)).select("station", "feed").distinct()
    play = lambda artist, song, time: F.struct(artist.alias("artist"), song.alias("song"), time.alias("play_time"))
    # Songs have the fields of a play in its order, so only their names change.
    clock = clock_songs(F.col("data")).cast("array<struct<artist:string,song:string,play_time:bigint>>")
    titled = F.filter(range_events(F.col("data")), lambda e: e.title != "")
    ranged = F.transform(titled, lambda e: play(e.artist, e.title, whole_number(e.id)))
    plays = F.when(F.col("feed") == "clock", clock).when(F.col("feed") == "range", ranged)
    return (snapshots.join(feeds, "station")
            .select("station", "day", F.explode(plays).alias("e"))
            .select("station", "day", "e.artist", "e.song", "e.play_time"))


def plays_union(snapshots: DataFrame, stations: DataFrame) -> DataFrame:
    """Union both shapes and collapse repeated plays; ``n_copies`` counts the repeats.

    Grouping treats NULL as equal to NULL, like SQL UNION.  The aggregation
    combines map-side, so a hot station shuffles one row per distinct play and
    map task, not one per copy.
    """
    return (snapshot_plays(snapshots, stations)
            .groupBy(*PLAY_COLUMNS)
            .agg(F.count(F.lit(1)).alias("n_copies")))


def play_log(snapshots: DataFrame, stations: DataFrame) -> DataFrame:
    """The de-duplicated play log (station, artist, song, play_time).

    Few plays are stored twice, so looking for repeats before the shuffle would
    only fill memory.  The plays of a song at a station come together, and counts
    per song need no shuffle of their own.  Names compress so well that Spark would
    give a task more plays than its memory holds, so the number of tasks follows
    the number of documents.
    """
    tasks = max(snapshots.sparkSession.sparkContext.defaultParallelism, math.ceil(snapshots.count() / TASK_DOCUMENTS))
    return snapshot_plays(snapshots, stations).select(*PLAY_COLUMNS).repartition(tasks, "station", "artist", "song").distinct()
