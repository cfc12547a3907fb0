"""Resolution and publishing jobs agree with their DuckDB statements."""

import pytest

from spinlog.plans import oracle_sql as Q
from spinlog.plans import publish

from compare import assert_same

CASES = [
    (publish.track_cache_lookup, Q.TRACK_CACHE_LOOKUP_SQL),
    (publish.track_cache_misses, Q.TRACK_CACHE_MISSES_SQL),
    (publish.search_requests, Q.SEARCH_REQUESTS_SQL),
    (publish.catalog_prefix_match, Q.CATALOG_PREFIX_MATCH_SQL),
    (publish.track_resolve, Q.TRACK_RESOLVE_SQL),
    (publish.unresolved_report, Q.UNRESOLVED_REPORT_SQL),
    (publish.track_resolution_rate, Q.TRACK_RESOLUTION_RATE_SQL),
    (publish.first_n_resolved, Q.FIRST_N_RESOLVED_SQL),
    (publish.playlist_duplicate_tracks, Q.PLAYLIST_DUPLICATE_TRACKS_SQL),
    (publish.playlist_get_or_create, Q.PLAYLIST_GET_OR_CREATE_SQL),
    (publish.playlist_assemble, Q.PLAYLIST_ASSEMBLE_SQL),
    (publish.playlist_publish, Q.PLAYLIST_PUBLISH_SQL),
    (publish.track_cache_upsert, Q.TRACK_CACHE_UPSERT_SQL),
    (publish.cache_eviction_report, Q.CACHE_EVICTION_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)
