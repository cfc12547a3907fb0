"""Landing, feed-parsing and ingest jobs agree with their DuckDB statements."""

import os

import pytest

from spinlog.plans import ingest
from spinlog.plans import landing_sql as Q
from spinlog.sources.store import VersionedTable
from spinlog.sources.tables import TableFolder

from compare import assert_same
from conftest import duck_connection

CASES = [
    (ingest.page_date_extract, Q.PAGE_DATE_EXTRACT_SQL),
    (ingest.jsonp_feed_explode, Q.JSONP_FEED_EXPLODE_SQL),
    (ingest.clock_parse, Q.CLOCK_PARSE_SQL),
    (ingest.clock_parse_12h, Q.CLOCK_PARSE_12H_SQL),
    (ingest.day_rollover, Q.DAY_ROLLOVER_SQL),
    (ingest.day_rollover_reversed, Q.DAY_ROLLOVER_REVERSED_SQL),
    (ingest.malformed_clock_filter, Q.MALFORMED_CLOCK_FILTER_SQL),
    (ingest.play_time_rebuild, Q.PLAY_TIME_REBUILD_SQL),
    (ingest.snapshot_pack, Q.SNAPSHOT_PACK_SQL),
    (ingest.clock_feed_ingest, Q.CLOCK_FEED_INGEST_SQL),
    (ingest.feed_quality_report, Q.FEED_QUALITY_REPORT_SQL),
    (ingest.landing_dedup, Q.LANDING_DEDUP_SQL),
    (ingest.day_key, Q.DAY_KEY_SQL),
    (ingest.empty_snapshot_filter, Q.EMPTY_SNAPSHOT_FILTER_SQL),
    (ingest.range_feed_ingest, Q.RANGE_FEED_INGEST_SQL),
    (ingest.snapshot_upsert, Q.SNAPSHOT_UPSERT_SQL),
    (ingest.snapshot_scan, Q.SNAPSHOT_SCAN_SQL),
    (ingest.high_water_mark, Q.HIGH_WATER_MARK_SQL),
    (ingest.backfill_windows, Q.BACKFILL_WINDOWS_SQL),
    (ingest.backfill_plan, Q.BACKFILL_PLAN_SQL),
    (ingest.landing_validate, Q.LANDING_VALIDATE_SQL),
    (ingest.refetch_loss_report, Q.REFETCH_LOSS_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES[:11], ids=[c[0].__name__ for c in CASES[:11]])
def test_odd_rows_match_duckdb(spark, job, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, folder), duck_connection(folder), sql)


def test_usable_rows_are_passed_on_unchanged(spark, sf_dir, tmp_path):
    failed = {(r.fetch_id, r.kind) for r in ingest.landing_validate(spark, sf_dir, str(tmp_path)).collect()}
    landing = TableFolder(spark, sf_dir).landing.collect()
    passed = VersionedTable(spark, f"{tmp_path}/passed").read().collect()
    assert sorted(map(repr, passed)) == sorted(repr(r) for r in landing if (r.fetch_id, r.kind) not in failed) and failed and passed
