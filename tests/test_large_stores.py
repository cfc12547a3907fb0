"""Steps that must stay small however large the documents around them are."""

import datetime
import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from spinlog.functions.clock import clock_seconds
from spinlog.operators import counts as N
from spinlog.operators import feeds as FD
from spinlog.operators import plays as P
from spinlog.sources.store import SnapshotStore
from spinlog.sources.tables import LANDING

PLAYS = "station string, artist string, song string, play_time long"


@pytest.fixture
def conf(spark):
    """Sets Spark settings for one test."""
    before = {}

    def put(key, value):
        before[key] = spark.conf.get(key)
        spark.conf.set(key, value)

    yield put
    for key, value in before.items():
        spark.conf.set(key, value)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reading_the_store_does_not_shuffle_its_documents(spark, conf):
    conf("spark.sql.autoBroadcastJoinThreshold", "50000")
    text = F.concat_ws("", F.transform(F.sequence(F.lit(1), F.lit(500)), lambda i: F.sha2(F.concat(F.col("id").cast("string"), i.cast("string")), 256)))
    docs = spark.range(20).select(F.lit("a").alias("station"), F.date_add(F.lit(datetime.date(2018, 1, 1)), F.col("id").cast("int")).alias("day"), text.alias("data"))
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.seed(docs)
    store.upsert(docs.limit(15))
    assert "SortMergeJoin" not in plan(store.read())
    assert store.read().count() == 20


def test_only_winning_fetches_are_packed(spark, monkeypatch):
    # Made-up responses: three fetches of one page day, the last of which doesn't parse.
    page = '<select id="playlist-select"><option>Choose</option><option>x</option><option>January 9, 2018</option></select>'
    feed = 'cb({"songs": [{"artist": "a", "song": "s", "date": "01:00AM"}]});'
    rows = [("a", kind, f"f{i}", i, None, None, body) for i in range(3) for kind, body in (("page", page), ("clock", feed if i < 2 else "cb({"))]
    packed, pack = [], FD.snapshot_pack
    monkeypatch.setattr(FD, "snapshot_pack", lambda landing, *how: packed.append({r.fetch_id for r in landing.collect()}) or pack(landing, *how))
    got = FD.clock_feed_ingest(spark.createDataFrame(rows, LANDING)).collect()
    assert packed == [{"f1"}]
    assert [(r.station, r.day, r.fetch_id, len(r.songs)) for r in got] == [("a", datetime.date(2018, 1, 9), "f1", 1)]


def test_counts_per_song_need_no_shuffle_of_their_own(spark):
    docs = spark.createDataFrame([("a", datetime.date(2018, 1, 3), "{}")], "station string, day date, data string")
    log = P.play_log(docs, spark.createDataFrame([("a", "clock")], "station string, feed string"))
    shuffles = lambda df: plan(df).count("Exchange hashpartitioning")
    assert shuffles(N.counts_all_time(log)) == shuffles(log)


def test_a_clock_is_matched_once(spark):
    clocks = ["03:15PM", "12:05AM", "3:5pm", "15:15PM", "24:00AM", "xx:xxAM", "03:15PM\n", "1:2:03AM", "", None]
    df = spark.createDataFrame([(c,) for c in clocks], "clock string")
    want = {"ignore": [11700, 43500, 11100, 54900] + [None] * 6, "apply": [54900, 300] + [None] * 8}
    for how, seconds in want.items():
        read = df.select(clock_seconds(F.col("clock"), how).alias("seconds"))
        assert [r.seconds for r in read.collect()] == seconds
        assert "regexp_extract" not in plan(read)


def test_periods_are_given_to_sums_of_plays(spark):
    # Made-up times: the second that 2017 and 2018 share, one before it, a recent one, and none.
    plays = spark.createDataFrame([("a", "x", "y", t) for t in (1514764801, 1514764800, 1516000000, None)], PLAYS)
    counts = N.counts_by_period(plays, 1516060800)
    assert {r.period: r.play_count for r in counts.collect()} == {"all": 4, "2017": 2, "2018": 2, "week": 1}
    assert "HashAggregate" in plan(counts).split("Generate")[-1]


def test_tasks_of_the_play_log_follow_the_documents(spark, monkeypatch):
    monkeypatch.setattr(P, "TASK_DOCUMENTS", 1, raising=False)
    docs = spark.range(19).select(F.lit("a").alias("station"), F.date_add(F.lit(datetime.date(2018, 1, 1)), F.col("id").cast("int")).alias("day"), F.lit("{}").alias("data"))
    log = P.play_log(docs, spark.createDataFrame([("a", "clock")], "station string, feed string"))
    assert ", 19)" in plan(log)
