"""Jobs over the whole play log and runs that build on earlier ones."""

import pytest

from spinlog.operators import charts as C

WEEK = 604800


def test_a_career_with_gaps(spark):
    # The station has charts 1, 2, 4, 5, 7 and 8; the song is missing from chart 5 alone.
    rows = [("s", week * WEEK, 2, "other", "x") for week in (1, 2, 4, 5, 7, 8)] + [("s", week * WEEK, rank, None, "song") for week, rank in ((1, 9), (2, 3), (4, 3), (7, 4), (8, 5))]
    trends = C.chart_trends(spark.createDataFrame(rows, "station string, chart_time long, rank long, artist string, song string"))
    assert [tuple(r)[3:] for r in trends.where("song = 'song'").collect()] == [(WEEK, 8 * WEEK, 5, 3, 2 * WEEK, 3, 1)]


def test_exact_shares_are_enough(spark):
    counts = spark.createDataFrame([("s", 0, n) for n in (5, 2, 2, 1)] + [("t", 0, n) for n in (1, 1, 1)], "station string, chart_time long, play_count long")
    assert {tuple(r) for r in C.rotation_depth(counts).collect()} == {("s", 0, 10, 4, 1, 3), ("t", 0, 3, 3, 2, 3)}
