"""Stored documents and pages with unusual content, against values written by hand.

All rows are made up for these tests.
"""

from datetime import date

from pyspark.sql import functions as F

from spinlog.functions.clock import option_text
from spinlog.operators import counts, plays

STATIONS = [("0102", "range"), ("c", "clock")]
SONG = '{"data":{"songs":[{"artist_name":"A","song_name":"B","last_played":%s}]}}'


def log(spark, *docs):
    snapshots = spark.createDataFrame([(s, date(2018, 1, 1), d) for s, d in docs], "station string, day date, data string")
    stations = spark.createDataFrame(STATIONS, "station string, feed string")
    return plays.play_log(snapshots, stations)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_text_after_the_object_makes_a_document_unusable(spark):
    assert rows(log(spark, ("c", SONG % 5), ("c", SONG % 6 + " junk"), ("c", SONG % 7 + "," + SONG % 8), ("c", SONG % 9 + "]"), ("c", SONG % 9 + ",{}]"))) == [("c", "A", "B", 5)]


def test_event_ids(spark):
    events = ",".join('{"id":%s,"artist":"A","title":"%d"}' % (x, i) for i, x in enumerate(['12', '"13"', '-5', '"12\\n"', '"x"', 'null', '"-5"', '1.0']))
    assert [(r[2], r[3]) for r in rows(log(spark, ("0102", '{"events":[%s]}' % events)))] == [
        ("0", 12), ("1", 13), ("2", -5), ("3", None), ("4", None), ("5", None), ("6", None), ("7", None)]


def test_only_a_real_id_marks_the_date_list(spark):
    options = "<option>Choose</option><option>x</option><option>%s</option>"
    page = f'<ul data-id="playlist-select">{options % "no"}</ul><select id="playlist-select">{options % "January 15, 2018"}</select>'
    assert spark.createDataFrame([(page,)], "p string").select(option_text(F.col("p"))).first()[0] == "January 15, 2018"


def test_play_times_beyond_the_calendar_count_for_all_time_only(spark):
    got = counts.counts_by_period(log(spark, ("c", SONG % 1516060800000000), ("c", SONG % 1500000000)), 1516060800)
    assert {(r.period, r.play_count) for r in got.collect()} == {("all", 2), ("2017", 1), ("week", 1)}
