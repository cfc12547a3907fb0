"""DuckDB SQL stating what the landing, feed-parsing and ingest jobs return.

Each constant is a complete query over the tables registered under their own
names (landing, snapshots, stations).  The test suite runs them in DuckDB and
compares with the Spark jobs.  They are written from the job definitions, with
DuckDB's own functions: RE2 regular expressions, strptime and json_each.
"""

_SPACE = r"[ \t\n\r\x0B\f]"
_STRIP = f"'^{_SPACE}+|{_SPACE}+$'"
# The date selector of a station page and its options.
_SELECT = r"""'(?is)<select[^>]*\bid\s*=\s*["'']?playlist-select["'']?[^>]*>(.*?)</select\s*>'"""
_OPTION = r"'(?is)<option[^>]*>(.*?)</option\s*>'"
_JSONP = r"'(?s)^\s*[\w$.]+\((.*)\)\s*;?\s*\z'"
_CLOCK = r"'^(\d{1,2}):(\d{1,2})([AaPp][Mm])\z'"
_CLOCK_12H = r"'^(\d{1,2}):(\d{2})([AaPp][Mm])\z'"


def _utc_date(c: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor({c} / 86400) AS INTEGER))"


def _date_epoch(c: str) -> str:
    return f"(CAST(date_diff('day', DATE '1970-01-01', {c}) AS BIGINT) * 86400)"


LANDING_CTE = f"""
WITH rows AS (SELECT DISTINCT * FROM landing),
pages AS (
  SELECT fetch_id, station,
         CASE WHEN regexp_matches(body, {_SELECT}) THEN
           regexp_replace(regexp_replace(
             list_extract(regexp_extract_all(regexp_extract(body, {_SELECT}, 1), {_OPTION}, 1), 3),
             '<[^>]*>', '', 'g'), {_STRIP}, '', 'g') END AS option_text
  FROM rows WHERE kind = 'page'
),
page_dates AS (
  SELECT fetch_id, station,
         coalesce(CAST(try_strptime(option_text, '%B %d, %Y') AS DATE),
                  CAST(try_strptime(option_text, '%b %d, %Y') AS DATE)) AS page_date
  FROM pages
),
page_epochs AS (
  SELECT fetch_id, station, page_date, {_date_epoch('page_date')} AS page_epoch FROM page_dates
),
feeds AS (
  SELECT fetch_id, station, fetched_at,
         TRY_CAST(CASE WHEN regexp_matches(body, {_JSONP})
                       THEN regexp_extract(body, {_JSONP}, 1) END AS JSON) AS doc
  FROM rows WHERE kind = 'clock'
),
parsed_feeds AS (
  SELECT * FROM feeds WHERE json_type(doc, '$.songs') = 'ARRAY'
),
entries AS (
  SELECT f.fetch_id, f.station, CAST(e.key AS BIGINT) AS pos,
         e.value->>'artist' AS artist, e.value->>'song' AS song, e.value->>'date' AS clock
  FROM parsed_feeds f, json_each(f.doc, '$.songs') e
),
clocked AS (
  SELECT *,
    CASE WHEN regexp_matches(clock, {_CLOCK})
              AND CAST(regexp_extract(clock, {_CLOCK}, 1) AS BIGINT) <= 23
              AND CAST(regexp_extract(clock, {_CLOCK}, 2) AS BIGINT) <= 59
         THEN CAST(regexp_extract(clock, {_CLOCK}, 1) AS BIGINT) * 3600
              + CAST(regexp_extract(clock, {_CLOCK}, 2) AS BIGINT) * 60 END AS seconds,
    CASE WHEN regexp_matches(clock, {_CLOCK_12H})
              AND CAST(regexp_extract(clock, {_CLOCK_12H}, 1) AS BIGINT) BETWEEN 1 AND 12
              AND CAST(regexp_extract(clock, {_CLOCK_12H}, 2) AS BIGINT) <= 59
         THEN (CAST(regexp_extract(clock, {_CLOCK_12H}, 1) AS BIGINT) % 12
               + CASE WHEN upper(regexp_extract(clock, {_CLOCK_12H}, 3)) = 'PM' THEN 12 ELSE 0 END) * 3600
              + CAST(regexp_extract(clock, {_CLOCK_12H}, 2) AS BIGINT) * 60 END AS seconds_12h,
    right(clock, 2) AS suffix
  FROM entries
),
with_prev AS (
  SELECT *, last_value(suffix IGNORE NULLS) OVER (
              PARTITION BY fetch_id ORDER BY pos
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_suffix
  FROM clocked
),
rolled AS (
  SELECT *,
    CAST(sum(CASE WHEN suffix = 'AM' AND prev_suffix = 'PM' THEN 1 ELSE 0 END) OVER (
      PARTITION BY fetch_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
      AS day_offset,
    CAST(sum(CASE WHEN suffix = 'PM' AND prev_suffix = 'AM' THEN 1 ELSE 0 END) OVER (
      PARTITION BY fetch_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
      AS day_offset_reversed
  FROM with_prev
),
rebuilt AS (
  SELECT r.fetch_id, r.station, r.pos, r.artist, r.song,
         p.page_epoch + r.seconds - 86400 * r.day_offset AS play_time
  FROM rolled r JOIN page_epochs p ON p.fetch_id = r.fetch_id
  WHERE r.seconds IS NOT NULL AND p.page_epoch IS NOT NULL
),
packs AS (
  SELECT f.fetch_id, f.station, p.page_date AS day, f.fetched_at,
         coalesce((SELECT list({{'artist_name': b.artist, 'song_name': b.song,
                                 'last_played': b.play_time}} ORDER BY b.pos)
                   FROM rebuilt b WHERE b.fetch_id = f.fetch_id),
                  []) AS songs
  FROM parsed_feeds f JOIN page_epochs p ON p.fetch_id = f.fetch_id
  WHERE p.page_date IS NOT NULL
),
clock_winners AS (
  SELECT station, day, fetch_id, songs FROM (
    SELECT *, row_number() OVER (PARTITION BY station, day
                                 ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM packs)
  WHERE rn = 1
),
ranges AS (
  SELECT fetch_id, station, fetched_at, window_start, window_end, body,
         {_utc_date('window_start')} AS day,
         CASE WHEN json_type(TRY_CAST(body AS JSON), '$.events') = 'ARRAY'
              THEN CAST(json_array_length(TRY_CAST(body AS JSON), '$.events') AS BIGINT) END AS n_events
  FROM rows WHERE kind = 'range'
),
range_winners AS (
  SELECT station, day, fetch_id, n_events, body FROM (
    SELECT *, row_number() OVER (PARTITION BY station, day
                                 ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM ranges WHERE n_events >= 1)
  WHERE rn = 1
),
marks AS (
  SELECT st.station, st.feed,
         coalesce(m.latest, st.backfill_from, DATE '2013-08-01') AS mark,
         m.latest IS NOT NULL AS from_store
  FROM stations st LEFT JOIN (SELECT station, max(day) AS latest FROM snapshots GROUP BY station) m
    ON m.station = st.station
)
"""

PAGE_DATE_EXTRACT_SQL = LANDING_CTE + "SELECT fetch_id, station, page_date, page_epoch FROM page_epochs"

JSONP_FEED_EXPLODE_SQL = LANDING_CTE + "SELECT fetch_id, pos, artist, song, clock FROM entries"

CLOCK_PARSE_SQL = LANDING_CTE + "SELECT fetch_id, pos, clock, seconds FROM clocked"

CLOCK_PARSE_12H_SQL = LANDING_CTE + \
    "SELECT fetch_id, pos, clock, seconds_12h AS seconds FROM clocked"

DAY_ROLLOVER_SQL = LANDING_CTE + "SELECT fetch_id, pos, clock, day_offset FROM rolled"

DAY_ROLLOVER_REVERSED_SQL = LANDING_CTE + \
    "SELECT fetch_id, pos, clock, day_offset_reversed AS day_offset FROM rolled"

MALFORMED_CLOCK_FILTER_SQL = LANDING_CTE + """
SELECT fetch_id, pos, artist, song, clock, seconds, day_offset FROM rolled WHERE seconds IS NOT NULL
"""

PLAY_TIME_REBUILD_SQL = LANDING_CTE + "SELECT * FROM rebuilt"

SNAPSHOT_PACK_SQL = LANDING_CTE + "SELECT fetch_id, station, day, fetched_at, songs FROM packs"

CLOCK_FEED_INGEST_SQL = LANDING_CTE + "SELECT station, day, fetch_id, songs FROM clock_winners"

FEED_QUALITY_REPORT_SQL = LANDING_CTE + """
SELECT f.fetch_id, f.station,
       count(r.pos)::BIGINT AS n_entries,
       count(r.pos) FILTER (WHERE r.clock IS NULL)::BIGINT AS n_null_clock,
       count(r.pos) FILTER (WHERE r.clock IS NOT NULL AND r.seconds IS NULL)::BIGINT AS n_bad_clock,
       coalesce(max(r.day_offset), 0)::BIGINT AS n_rollovers,
       coalesce(bool_or(p.page_date IS NOT NULL), false) AS has_page_date
FROM parsed_feeds f
LEFT JOIN rolled r ON r.fetch_id = f.fetch_id
LEFT JOIN page_epochs p ON p.fetch_id = f.fetch_id
GROUP BY f.fetch_id, f.station
"""

LANDING_DEDUP_SQL = """
SELECT DISTINCT station, kind, fetch_id, fetched_at, window_start, window_end, body FROM landing
"""

DAY_KEY_SQL = LANDING_CTE + f"""
SELECT fetch_id, kind, fetched_at, {_utc_date('fetched_at')} AS fetch_day,
       fetched_at - (fetched_at % 86400) AS fetch_day_epoch, {_utc_date('window_start')} AS window_day
FROM rows
"""

EMPTY_SNAPSHOT_FILTER_SQL = LANDING_CTE + """
SELECT fetch_id, station, day, n_events, coalesce(n_events >= 1, false) AS kept FROM ranges
"""

RANGE_FEED_INGEST_SQL = LANDING_CTE + "SELECT station, day, fetch_id, n_events FROM range_winners"

SNAPSHOT_UPSERT_SQL = LANDING_CTE + """
SELECT k.station, k.day, CASE WHEN w.fetch_id IS NOT NULL THEN w.body ELSE s.data END AS data
FROM (SELECT station, day FROM snapshots UNION SELECT station, day FROM range_winners) k
LEFT JOIN range_winners w ON w.station = k.station AND w.day = k.day
LEFT JOIN (SELECT DISTINCT station, day, data FROM snapshots) s ON s.station = k.station AND s.day = k.day
"""

SNAPSHOT_SCAN_SQL = "SELECT station, day, data FROM snapshots WHERE station = 'pulse-fm'"

HIGH_WATER_MARK_SQL = LANDING_CTE + "SELECT station, mark, from_store FROM marks"

BACKFILL_WINDOWS_SQL = LANDING_CTE + f"""
SELECT station, window_start, least(window_start + 86400, 1516080000) AS window_end
FROM (SELECT station, unnest(generate_series({_date_epoch('mark')}, 1516080000, 86400)) AS window_start
      FROM marks WHERE {_date_epoch('mark')} <= 1516080000)
"""

BACKFILL_PLAN_SQL = LANDING_CTE + f"""
SELECT station, {_utc_date('window_start')} AS day, window_start,
       least(window_start + 86400, 1516060800) AS window_end
FROM (SELECT station, unnest(generate_series({_date_epoch('mark')}, 1516060800, 86400)) AS window_start
      FROM marks WHERE feed = 'range' AND {_date_epoch('mark')} <= 1516060800)
"""

LANDING_VALIDATE_SQL = LANDING_CTE + """
SELECT station, kind, fetch_id, reason FROM (
  SELECT r.station, r.kind, r.fetch_id,
    CASE
      WHEN r.kind = 'page' AND NOT EXISTS (SELECT 1 FROM rows c WHERE c.fetch_id = r.fetch_id AND c.kind = 'clock')
        THEN 'unpaired'
      WHEN r.kind = 'clock' AND NOT EXISTS (SELECT 1 FROM rows c WHERE c.fetch_id = r.fetch_id AND c.kind = 'page')
        THEN 'unpaired'
      WHEN r.kind = 'page' AND (SELECT p.page_date FROM page_dates p WHERE p.fetch_id = r.fetch_id) IS NULL
        THEN 'no_page_date'
      WHEN r.kind = 'clock' AND NOT EXISTS (SELECT 1 FROM parsed_feeds f WHERE f.fetch_id = r.fetch_id)
        THEN 'bad_json'
      WHEN r.kind = 'range' AND (SELECT g.n_events FROM ranges g WHERE g.fetch_id = r.fetch_id) IS NULL
        THEN 'bad_json'
      WHEN r.kind = 'range' AND (SELECT g.n_events FROM ranges g WHERE g.fetch_id = r.fetch_id) = 0
        THEN 'empty_range'
    END AS reason
  FROM rows r)
WHERE reason IS NOT NULL
"""


def _range_plays(source: str, text: str) -> str:
    """Titled events of range documents in ``source`` (station, day, ``text``)."""
    return f"""
  SELECT d.station, d.day, e.value->>'artist' AS artist, e.value->>'title' AS song,
         CASE WHEN json_type(e.value->'id') IN ('BIGINT', 'UBIGINT')
                   OR (json_type(e.value->'id') = 'VARCHAR'
                       AND regexp_full_match(e.value->>'id', '[0-9]+'))
              THEN TRY_CAST(e.value->>'id' AS BIGINT) END AS play_time
  FROM {source} d, json_each(TRY_CAST(d.{text} AS JSON), '$.events') e
  WHERE json_type(TRY_CAST(d.{text} AS JSON), '$.events') = 'ARRAY'
    AND e.value->>'title' IS NOT NULL AND e.value->>'title' <> ''"""


REFETCH_LOSS_REPORT_SQL = LANDING_CTE + f""",
replaced AS (
  SELECT w.station, w.day, w.body FROM range_winners w
  WHERE EXISTS (SELECT 1 FROM snapshots s WHERE s.station = w.station AND s.day = w.day)
),
old_docs AS (
  SELECT DISTINCT s.station, s.day, s.data FROM snapshots s
  JOIN replaced r ON r.station = s.station AND r.day = s.day
),
before AS ({_range_plays('old_docs', 'data')}),
after AS ({_range_plays('replaced', 'body')}),
per_play AS (
  SELECT station, day, artist, song, play_time, sum(b) AS nb, sum(a) AS na FROM (
    SELECT station, day, artist, song, play_time, 1 AS b, 0 AS a FROM before
    UNION ALL SELECT station, day, artist, song, play_time, 0, 1 FROM after)
  GROUP BY ALL
)
SELECT r.station, r.day,
       coalesce(sum(p.nb), 0)::BIGINT AS plays_before,
       coalesce(sum(p.na), 0)::BIGINT AS plays_after,
       coalesce(sum(greatest(p.nb - p.na, 0)), 0)::BIGINT AS lost
FROM replaced r LEFT JOIN per_play p ON p.station = r.station AND p.day = r.day
GROUP BY r.station, r.day
"""


def over_updated_store(sql: str) -> str:
    """``sql`` (a statement over ``snapshots``) evaluated over the store after both ingests.

    The updated store keeps every stored day that no landed fetch replaces and
    takes the winning clock document or range body for the others.
    """
    updated = """,
updated_store AS (
  SELECT station, day, data FROM (SELECT DISTINCT station, day, data FROM snapshots) s
  WHERE NOT EXISTS (SELECT 1 FROM clock_winners c WHERE c.station = s.station AND c.day = s.day)
    AND NOT EXISTS (SELECT 1 FROM range_winners r WHERE r.station = s.station AND r.day = s.day)
  UNION ALL
  SELECT station, day, CAST(to_json({'data': {'songs': songs}}) AS VARCHAR) FROM clock_winners
  UNION ALL
  SELECT station, day, body FROM range_winners
),
"""
    body = sql.replace("\nWITH docs AS", "docs AS", 1)
    body = body.replace("FROM snapshots s JOIN stations st", "FROM updated_store s JOIN stations st", 1)
    return LANDING_CTE + updated + body


def _statements():
    from spinlog.plans import oracle_sql as Q
    return Q.CHART_BUILD_SQL, Q.PLAYLIST_PUBLISH_SQL, Q.COUNTS_ALL_TIME_SQL


_CHARTS, _PUBLISH, _ALL_TIME = _statements()

# One scheduled run: publishing over the store after ingesting all of landing.
HOURLY_RUN_SQL = over_updated_store(_PUBLISH)
# Charts rebuilt over the store after the landed responses are applied.
INCREMENTAL_REFRESH_SQL = over_updated_store(_CHARTS)
# All-time counts over the store after the landed responses are applied.
STREAMING_PLAY_COUNTS_SQL = over_updated_store(_ALL_TIME)
