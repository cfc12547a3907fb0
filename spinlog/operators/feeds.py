"""Turn landed clock-station pages and feeds into stored day documents.

A clock feed lists songs newest first with a bare time of day.  The page
fetched with it names the feed's date.  Play times are rebuilt as page date
+ clock - one day per rollover counted above the entry, where a rollover is
an entry whose clock ends in the ``to`` suffix while the nearest earlier
non-NULL clock ended in the ``from`` suffix (case-sensitive).  Entries whose
clock does not parse still move the rollover state and are dropped only
afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinlog.functions.clock import clock_seconds, clock_suffix, page_date
from spinlog.functions.documents import SONG_STRUCT, clock_document, once
from spinlog.functions.timekeys import DAY, date_epoch
from spinlog.operators.landing import clock_feed_songs, responses
from spinlog.session import materialize

ROLLOVER = ("PM", "AM")


def page_date_extract(landing: DataFrame, index: int = 2) -> DataFrame:
    """The feed date of each landed page: its date selector's third option.

    Dates are read before copies are dropped, so pages are not shuffled.
    """
    pages = landing.where(F.col("kind") == "page").select("fetch_id", "station", page_date(F.col("body"), index).alias("page_date"))
    return pages.dropDuplicates(["fetch_id"]).withColumn("page_epoch", date_epoch(F.col("page_date")))


def clock_feeds(landing: DataFrame) -> DataFrame:
    """Clock responses whose body unwraps and parses, with their songs array."""
    feeds = responses(landing, "clock")
    return (feeds.select("fetch_id", "station", "fetched_at",
                         once(clock_feed_songs(F.col("body"))).alias("songs"))
            .where(F.col("songs").isNotNull()))


def jsonp_feed_explode(landing: DataFrame) -> DataFrame:
    """Song entries of each clock feed in feed order, ``pos`` from 0."""
    return (clock_feeds(landing)
            .select("fetch_id", "station", F.posexplode("songs").alias("pos", "e"))
            .select("fetch_id", "station", F.col("pos").cast("long").alias("pos"),
                    F.col("e.artist").alias("artist"), F.col("e.song").alias("song"),
                    F.col("e.date").alias("clock")))


def clock_parse(entries: DataFrame, meridiem: str = "ignore") -> DataFrame:
    """Seconds after midnight of each entry's clock (NULL when unreadable)."""
    return entries.withColumn("seconds", clock_seconds(F.col("clock"), meridiem))


def day_rollover(entries: DataFrame, transition: tuple[str, str] = ROLLOVER) -> DataFrame:
    """Running count of day boundaries from the top of each feed down to each entry."""
    before, after = transition
    w = Window.partitionBy("fetch_id").orderBy("pos")
    suffix = clock_suffix(F.col("clock"))
    prev = F.last(suffix, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    step = F.when((suffix == after) & (prev == before), 1).otherwise(0)
    return entries.withColumn("day_offset", F.sum(step).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("long"))


def feed_entries(landing: DataFrame, meridiem: str = "ignore",
                 transition: tuple[str, str] = ROLLOVER) -> DataFrame:
    """Exploded entries with seconds and day_offset, every entry kept."""
    return day_rollover(clock_parse(jsonp_feed_explode(landing), meridiem), transition)


def malformed_clock_filter(entries: DataFrame) -> DataFrame:
    """Keep entries with a readable clock; offsets were counted before this."""
    return entries.where(F.col("seconds").isNotNull())


def play_time_rebuild(entries: DataFrame, pages: DataFrame) -> DataFrame:
    """Epoch play times of usable entries: page date + clock - whole days rolled over."""
    kept = malformed_clock_filter(entries)
    dated = pages.where(F.col("page_epoch").isNotNull()).select("fetch_id", "page_epoch")
    return (kept.join(dated, "fetch_id")
            .select("fetch_id", "station", "pos", "artist", "song",
                    (F.col("page_epoch") + F.col("seconds")
                     - F.lit(DAY) * F.col("day_offset")).alias("play_time")))


def snapshot_pack(landing: DataFrame, meridiem: str = "ignore",
                  transition: tuple[str, str] = ROLLOVER) -> DataFrame:
    """One document per usable fetch: its rebuilt plays in feed order, keyed by page day.

    A fetch whose page date and feed both parse but has no usable entries gets
    an empty list.  Every step is keyed by fetch_id, so one partitioning by
    fetch_id serves the pairing, the rollover window and the packing.  The
    parsed pages and feeds each feed two branches, so they are computed once
    into the checkpoint folder rather than parsed twice.
    """
    pages = materialize(page_date_extract(landing))
    feeds = materialize(clock_feeds(landing))
    entries = day_rollover(clock_parse(
        feeds.select("fetch_id", "station", F.posexplode("songs").alias("pos", "e"))
             .select("fetch_id", "station", F.col("pos").cast("long").alias("pos"),
                     F.col("e.artist").alias("artist"), F.col("e.song").alias("song"),
                     F.col("e.date").alias("clock")), meridiem), transition)
    plays = play_time_rebuild(entries, pages)
    packed = plays.groupBy("fetch_id").agg(F.sort_array(F.collect_list(
        F.struct("pos", F.col("artist").alias("artist_name"), F.col("song").alias("song_name"),
                 F.col("play_time").alias("last_played")))).alias("items"))
    usable = feeds.select("fetch_id", "station", "fetched_at").join(
        pages.where(F.col("page_date").isNotNull()).select("fetch_id", F.col("page_date").alias("day")),
        "fetch_id")
    songs = F.coalesce(
        F.transform("items", lambda x: F.struct(x["artist_name"].alias("artist_name"),
                                                x["song_name"].alias("song_name"),
                                                x["last_played"].alias("last_played"))),
        F.array().cast(f"array<{SONG_STRUCT}>"))
    return (usable.join(packed, "fetch_id", "left")
            .select("fetch_id", "station", "day", "fetched_at", songs.alias("songs")))


def winning_fetches(landing: DataFrame) -> DataFrame:
    """The usable clock fetch that each (station, page day) takes its document from: the largest (clock fetched_at, fetch_id).

    Feeds are judged where they lie, so no body is shuffled.
    """
    feeds = landing.where(F.col("kind") == "clock").select(
        "fetch_id", "station", "fetched_at", once(clock_feed_songs(F.col("body")).isNotNull()).alias("parsed"))
    dated = page_date_extract(landing).where(F.col("page_date").isNotNull()).select("fetch_id", F.col("page_date").alias("day"))
    best = F.max(F.struct("fetched_at", "fetch_id")).alias("w")
    return feeds.where("parsed").join(dated, "fetch_id").groupBy("station", "day").agg(best).select("w.fetch_id")


def clock_feed_ingest(landing: DataFrame, meridiem: str = "ignore",
                      transition: tuple[str, str] = ROLLOVER) -> DataFrame:
    """The winning document per (station, page day): largest (clock fetched_at, fetch_id).

    Stations are fetched many times a day, so only the fetches that win are packed.
    Returns station, day, fetch_id, fetched_at, songs and the document text.
    """
    won = materialize(winning_fetches(landing))
    packs = snapshot_pack(landing.join(won, "fetch_id", "left_semi"), meridiem, transition)
    return packs.select("station", "day", "fetch_id", "fetched_at", "songs", clock_document(F.col("songs")).alias("data"))


def feed_quality_report(landing: DataFrame) -> DataFrame:
    """Per parsed clock feed: entries, NULL clocks, unreadable clocks, rollovers, page date."""
    feeds = clock_feeds(landing)
    clocks = F.transform("songs", lambda x: x["date"])
    suffixes = F.filter(F.transform(clocks, lambda c: F.right(c, F.lit(2))), lambda s: s.isNotNull())
    rolls = F.aggregate(
        suffixes, F.struct(F.lit(None).cast("string").alias("prev"), F.lit(0).cast("long").alias("n")),
        lambda acc, s: F.struct(s.alias("prev"), (acc["n"] + F.when(
            (s == ROLLOVER[1]) & (acc["prev"] == ROLLOVER[0]), 1).otherwise(0)).alias("n")))
    dated = (page_date_extract(landing).where(F.col("page_date").isNotNull())
             .select("fetch_id", F.lit(True).alias("dated")))
    return (feeds.join(dated, "fetch_id", "left").select(
        "fetch_id", "station",
        F.size("songs").cast("long").alias("n_entries"),
        F.size(F.filter(clocks, lambda c: c.isNull())).cast("long").alias("n_null_clock"),
        F.size(F.filter(clocks, lambda c: c.isNotNull() & clock_seconds(c).isNull()))
         .cast("long").alias("n_bad_clock"),
        rolls["n"].alias("n_rollovers"),
        F.coalesce(F.col("dated"), F.lit(False)).alias("has_page_date")))
