"""Physical plans have the shape the jobs rely on at scale."""

import pytest

from spinlog.plans import charts, ingest


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", [ingest.jsonp_feed_explode, ingest.malformed_clock_filter, ingest.feed_quality_report], ids=lambda j: j.__name__)
def test_feeds_are_parsed_once(spark, small_dir, job):
    assert optimized(job(spark, small_dir)).count("from_json(") == 1


def test_station_filter_reaches_scan(spark, small_dir):
    p = plan(ingest.snapshot_scan(spark, small_dir))
    assert "PushedFilters: [IsNotNull(station), EqualTo(station,pulse-fm)]" in p


def test_top_k_uses_group_limit(spark, small_dir):
    df = charts.chart_top_k(spark, small_dir)
    assert "WindowGroupLimit" in optimized(df) or "WindowGroupLimit" in plan(df)
