"""Jobs over the landing area: feed parsing, landing checks, ingest and backfill."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlog.operators import feeds as FD
from spinlog.operators import ingest as IG
from spinlog.operators import landing as LD
from spinlog.plans import CHART_TIME
from spinlog.session import materialize, work_folder
from spinlog.sources.store import SnapshotStore, VersionedTable
from spinlog.sources.tables import TableFolder

# Run time of the backfill-window job: 2018-01-16 05:20 UTC, a partial day.
BACKFILL_RUN_TIME = 1516080000


def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return TableFolder(spark, folder).landing


def page_date_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The feed date named by each landed station page."""
    return FD.page_date_extract(_landing(spark, folder))


def jsonp_feed_explode(spark: SparkSession, folder: str) -> DataFrame:
    """Song entries of every landed clock feed, in feed order."""
    return FD.jsonp_feed_explode(_landing(spark, folder)).drop("station")


def clock_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds after midnight of each entry, the AM/PM suffix ignored."""
    e = FD.clock_parse(FD.jsonp_feed_explode(_landing(spark, folder)), "ignore")
    return e.select("fetch_id", "pos", "clock", "seconds")


def clock_parse_12h(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds after midnight of each entry, read as a 12-hour clock."""
    e = FD.clock_parse(FD.jsonp_feed_explode(_landing(spark, folder)), "apply")
    return e.select("fetch_id", "pos", "clock", "seconds")


def day_rollover(spark: SparkSession, folder: str) -> DataFrame:
    """Day boundaries counted above each entry, PM followed by AM."""
    e = FD.day_rollover(FD.jsonp_feed_explode(_landing(spark, folder)), ("PM", "AM"))
    return e.select("fetch_id", "pos", "clock", "day_offset")


def day_rollover_reversed(spark: SparkSession, folder: str) -> DataFrame:
    """Day boundaries for newest-first feeds: AM followed by PM."""
    e = FD.day_rollover(FD.jsonp_feed_explode(_landing(spark, folder)), ("AM", "PM"))
    return e.select("fetch_id", "pos", "clock", "day_offset")


def malformed_clock_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Entries with a readable clock, their day offsets counted over all entries."""
    e = FD.malformed_clock_filter(FD.feed_entries(_landing(spark, folder)))
    return e.select("fetch_id", "pos", "artist", "song", "clock", "seconds", "day_offset")


def play_time_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Epoch play times of usable clock-feed entries."""
    landing = _landing(spark, folder)
    return FD.play_time_rebuild(FD.feed_entries(landing), FD.page_date_extract(landing))


def snapshot_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable clock fetch packed as a day document's songs list."""
    return FD.snapshot_pack(_landing(spark, folder))


def feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per clock fetch: entries, missing and unreadable clocks, rollovers, page date."""
    return FD.feed_quality_report(_landing(spark, folder))


def landing_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows with copies removed."""
    return LD.landing_dedup(_landing(spark, folder))


def landing_validate(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Part unusable responses from the others; returns the unusable ones with their reason.

    Under ``out``, ``quarantine`` has what is returned and ``passed`` all other
    landed rows as they are.
    """
    landing, root = _landing(spark, folder), out or work_folder(spark, "validated")
    quarantine = VersionedTable(spark, f"{root}/quarantine")
    failed = quarantine.read(quarantine.save(LD.failures(landing)))
    VersionedTable(spark, f"{root}/passed").save(LD.without(landing, failed))
    return failed


def empty_snapshot_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Which landed range responses may replace a stored day."""
    return LD.empty_snapshot_filter(_landing(spark, folder))


def day_key(spark: SparkSession, folder: str) -> DataFrame:
    """The UTC fetch day, its start and the window day of each response."""
    return LD.day_key(_landing(spark, folder))


def snapshot_scan(spark: SparkSession, folder: str, station: str = "pulse-fm") -> DataFrame:
    """One station's stored snapshots; the station filter reaches the Parquet scan."""
    return TableFolder(spark, folder).snapshots.where(F.col("station") == station)


def _seeded_store(spark: SparkSession, t: TableFolder, store: str | None) -> SnapshotStore:
    s = SnapshotStore(spark, store or work_folder(spark, "snapshots"))
    s.seed(t.snapshots)
    return s


def _materialise(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the working folder and read it back, cutting its lineage."""
    table = VersionedTable(spark, work_folder(spark, name))
    return table.read(table.save(df))


def clock_feed_ingest(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Store each clock station's newest document per page day; returns the written days."""
    t = TableFolder(spark, folder)
    s = _seeded_store(spark, t, store)
    won = _materialise(spark, FD.clock_feed_ingest(t.landing), "clock_ingest")
    s.upsert(won.select("station", "day", "data", F.col("fetch_id").alias("source_fetch_id"),
                        F.col("fetched_at").alias("source_fetched_at")))
    return won.select("station", "day", "fetch_id", "songs")


def range_feed_ingest(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Store the last used range response per day; returns the written days."""
    t = TableFolder(spark, folder)
    s = _seeded_store(spark, t, store)
    won = _materialise(spark, IG.range_feed_ingest(t.landing), "range_ingest")
    s.upsert(won.select("station", "day", "data", F.col("fetch_id").alias("source_fetch_id"),
                        F.col("fetched_at").alias("source_fetched_at")))
    return won.select("station", "day", "fetch_id", "n_events")


def snapshot_upsert(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The whole store after the landed range responses are applied (written, then read)."""
    t = TableFolder(spark, folder)
    s = _seeded_store(spark, t, store)
    s.upsert(materialize(IG.range_feed_ingest(t.landing).select("station", "day", "data")))
    return s.read()


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's resume point."""
    t = TableFolder(spark, folder)
    return IG.high_water_mark(t.stations, t.snapshots)


def backfill_windows(spark: SparkSession, folder: str, as_of: int = BACKFILL_RUN_TIME) -> DataFrame:
    """Request windows of every station from its mark up to the run time."""
    t = TableFolder(spark, folder)
    return IG.backfill_windows(IG.high_water_mark(t.stations, t.snapshots), as_of).select(
        "station", "window_start", "window_end")


def backfill_plan(spark: SparkSession, folder: str, as_of: int = CHART_TIME) -> DataFrame:
    """Request windows each range station must fetch at the run time."""
    t = TableFolder(spark, folder)
    marks = IG.high_water_mark(stations_of_feed_full(t.stations, "range"), t.snapshots)
    return IG.backfill_windows(marks, as_of)


def stations_of_feed_full(stations: DataFrame, feed: str) -> DataFrame:
    return stations.where(F.col("feed") == feed)


def refetch_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Play counts of stored range days before and after their landed replacement."""
    t = TableFolder(spark, folder)
    return IG.refetch_loss_report(t.snapshots, materialize(IG.range_feed_ingest(t.landing)))


def backfill_catchup(spark: SparkSession, folder: str, as_of: int = CHART_TIME,
                     store: str | None = None) -> DataFrame:
    """Catch range stations up round by round: serve windows, store, advance the mark.

    Each round lists the windows from the current marks, picks the serving
    landed response per window, writes the non-empty ones into the store and
    reads the marks again.  A station leaves once its mark stays where it was;
    as marks only move forward, up to the run time, every station leaves.  Every
    round's writes are logged; the result is the last write of each day.
    """
    t = TableFolder(spark, folder)
    s = _seeded_store(spark, t, store)
    responses = materialize(LD.range_responses(t.landing))
    log = VersionedTable(spark, work_folder(spark, "catchup_log"))
    marks = materialize(IG.high_water_mark(stations_of_feed_full(t.stations, "range"), s.read()))
    while True:
        served = IG.serve_windows(IG.backfill_windows(marks, as_of), responses)
        v = log.save(served.where(F.col("n_events") >= 1))
        s.upsert(log.read(v).select("station", "day", "data", F.col("fetch_id").alias("source_fetch_id")))
        before = marks.select("station", F.col("mark").alias("before"), "mark")
        latest = s.read().groupBy("station").agg(F.max("day").alias("latest"))
        marks = materialize(before.join(latest, "station").where("latest > before").select("station", F.col("latest").alias("mark")))
        if marks.isEmpty():
            break
    writes = [log.read(n).select("station", "day", "fetch_id", "n_events", F.lit(n + 1).cast("long").alias("rounds")) for n in range(v + 1)]
    last = F.max_by(F.struct("fetch_id", "n_events", "rounds"), "rounds")
    return reduce(DataFrame.unionByName, writes).groupBy("station", "day").agg(last.alias("w")).select("station", "day", "w.*")
