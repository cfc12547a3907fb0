"""Checks and keys over landed responses.

A landed row is one fetched body: a station ``page`` (HTML), a ``clock``
feed (JSONP) or a ``range`` response (JSON).  A page and its clock feed share
a fetch_id.  Rows equal in (fetch_id, kind) are copies of one response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinlog.functions.clock import page_date, unwrap_jsonp
from spinlog.functions.documents import CLOCK_FEED, once, parse, range_events
from spinlog.functions.timekeys import day_start, utc_day

LANDING_COLUMNS = ["station", "kind", "fetch_id", "fetched_at", "window_start",
                   "window_end", "body"]


def landing_dedup(landing: DataFrame) -> DataFrame:
    """One row per distinct landed row; differing rows all stay."""
    return landing.select(*LANDING_COLUMNS).distinct()


def responses(landing: DataFrame, kind: str | None = None) -> DataFrame:
    """Landed responses of one kind (or all), one row per (fetch_id, kind).

    The rows are hash-partitioned by fetch_id before the copies are dropped, so
    later per-fetch work (pairing pages with feeds, per-feed windows) reuses
    that partitioning instead of shuffling again.
    """
    rows = landing if kind is None else landing.where(F.col("kind") == kind)
    return rows.repartition("fetch_id").dropDuplicates(["fetch_id", "kind"])


def clock_feed_songs(body):
    """The songs array of a clock feed body, NULL when it does not unwrap or parse."""
    # As an array's only element, the unwrapped text is used several times but unwrapped once.
    parsed = F.transform(F.array(unwrap_jsonp(body)), lambda text: parse(text, CLOCK_FEED))
    return F.get(parsed, F.lit(0)).getField("songs")


def day_key(landing: DataFrame) -> DataFrame:
    """The UTC day of each response's fetch and window, the key stored days use."""
    rows = responses(landing)
    return rows.select(
        "fetch_id", "kind", "fetched_at",
        utc_day(F.col("fetched_at")).alias("fetch_day"),
        day_start(F.col("fetched_at")).alias("fetch_day_epoch"),
        utc_day(F.col("window_start")).alias("window_day"))


def range_responses(landing: DataFrame) -> DataFrame:
    """Range responses with their event count and day (UTC date of window_start)."""
    rows = responses(landing, "range")
    return rows.select(
        "station", "kind", "fetch_id", "fetched_at", "window_start", "window_end", "body",
        utc_day(F.col("window_start")).alias("day"),
        once(F.size(range_events(F.col("body"))).cast("long")).alias("n_events"))


def empty_snapshot_filter(landing: DataFrame) -> DataFrame:
    """Whether each range response may replace a stored day: it parses and has events.

    Events are counted before copies are dropped, so bodies are not shuffled.
    """
    n = F.size(range_events(F.col("body"))).cast("long")
    rows = landing.where(F.col("kind") == "range").select(
        "fetch_id", "station", utc_day(F.col("window_start")).alias("day"), F.when(n >= 0, n).alias("n_events"))
    return rows.dropDuplicates(["fetch_id"]).withColumn("kept", F.coalesce(F.col("n_events") >= 1, F.lit(False)))


def landing_checks(landing: DataFrame) -> DataFrame:
    """Every distinct response (station, kind, fetch_id) with the first reason it is unusable, NULL when usable.

    Reasons, in order: ``unpaired`` (a page or clock feed without the other
    kind), ``no_page_date``, ``bad_json`` (no JSON object with a songs or
    events array), ``empty_range``.  Bodies are judged where they lie; only the
    verdicts are shuffled to pair pages with feeds.
    """
    kind, events = F.col("kind"), range_events(F.col("body"))
    fault = (F.when(kind == "page", F.when(page_date(F.col("body")).isNull(), "no_page_date"))
             .when(kind == "clock", F.when(clock_feed_songs(F.col("body")).isNull(), "bad_json"))
             .when(kind == "range", F.when(events.isNull(), "bad_json").when(F.size(events) == 0, "empty_range")))
    rows = landing.select("station", "kind", "fetch_id", fault.alias("fault")).repartition("fetch_id").dropDuplicates(["fetch_id", "kind"])
    by_fetch = Window.partitionBy("fetch_id")
    halves = F.count_if(kind.isin("page", "clock")).over(by_fetch)
    reason = F.when(kind.isin("page", "clock") & (halves < 2), "unpaired").otherwise(F.col("fault"))
    return rows.withColumn("reason", reason).drop("fault")


def failures(landing: DataFrame) -> DataFrame:
    """The responses that the ingest jobs cannot use, with their reason."""
    return landing_checks(landing).where(F.col("reason").isNotNull())


def without(landing: DataFrame, failed: DataFrame) -> DataFrame:
    """The landed rows that are not among the failed responses, unchanged."""
    return landing.join(failed.select("fetch_id", "kind"), ["fetch_id", "kind"], "left_anti").select(*LANDING_COLUMNS)
