"""Match chart rows to track ids: the name cache first, the catalogue otherwise.

Names are cleaned into cache keys (see ``spinlog.functions.text``).  The
catalogue search compares stripped, lower-cased keys: the artist must be equal
and the catalogue title must start with the chart title.  Among candidates an
equal title wins, then higher popularity (NULL lowest), then the smaller id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlog.functions.text import artist_key, match_form, search_query, strip_space, title_key
from spinlog.session import materialize

KEYS = ["artist_key", "song_key"]


def with_keys(chart: DataFrame) -> DataFrame:
    """Add the cleaned cache keys of a chart row's names (NULL for NULL names)."""
    return (chart.withColumn("artist_key", artist_key(F.col("artist")))
                 .withColumn("song_key", title_key(F.col("song"))))


def cache_index(cache: DataFrame) -> DataFrame:
    """One id per cached name: the smallest, so a name under two ids never multiplies rows."""
    return cache.groupBy(*KEYS).agg(F.min("song_id").alias("cached_id"))


def track_cache_lookup(chart: DataFrame, cache: DataFrame) -> DataFrame:
    """Chart rows with their keys and the cached id (NULL on a miss), one row each."""
    return with_keys(chart).join(cache_index(cache), KEYS, "left")


def track_cache_misses(lookup: DataFrame) -> DataFrame:
    """Distinct names the cache cannot resolve, with the number of chart rows using them."""
    return (lookup.where(F.col("cached_id").isNull() & F.col("artist_key").isNotNull()
                         & F.col("song_key").isNotNull())
            .groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_rows")))


def search_requests(misses: DataFrame) -> DataFrame:
    """One search request text per miss, for an outside resolver."""
    return misses.select(*KEYS, search_query(F.col("artist_key"), F.col("song_key")).alias("query"))


def catalog_prefix_match(misses: DataFrame, catalog: DataFrame) -> DataFrame:
    """The best catalogue track per miss by equal artist and title prefix.

    Catalogue titles are cut to the lengths that titles of the same artist's
    misses have, so that the search is an equi-join on (artist, prefix) =
    (artist, miss title).  The join therefore yields exactly the real candidates,
    never all pairs of an artist, and the best one per miss is kept by an
    aggregation that combines map-side.
    """
    wanted = (misses.select(*KEYS,
                            match_form(F.col("artist_key")).alias("m_artist"),
                            match_form(F.col("song_key")).alias("m_title"))
              .where(F.length("m_title") > 0))
    lengths = wanted.groupBy("m_artist").agg(F.collect_set(F.length("m_title")).alias("lengths"))
    cat = (catalog.select("song_id", "popularity",
                          match_form(artist_key(F.col("artist"))).alias("m_artist"),
                          match_form(title_key(F.col("title"))).alias("c_title"))
           .join(lengths, "m_artist"))
    fitting = F.filter("lengths", lambda n: n <= F.length("c_title"))
    prefixes = cat.select("song_id", "popularity", "m_artist", "c_title", F.explode(fitting).alias("n"))
    prefixes = prefixes.withColumn("m_title", F.expr("substring(c_title, 1, n)"))
    cand = wanted.join(prefixes, ["m_artist", "m_title"])
    exact = F.col("c_title") == F.col("m_title")
    best = F.min(F.struct((~exact).alias("k1"), F.col("popularity").isNull().alias("k2"),
                          (-F.col("popularity")).alias("k3"), F.col("song_id").alias("k4"),
                          exact.alias("exact_title")))
    return (cand.groupBy(*KEYS).agg(best.alias("b"))
            .select(*KEYS, F.col("b.k4").alias("song_id"), F.col("b.exact_title").alias("exact_title")))


def resolve_tracks(chart: DataFrame, cache: DataFrame, catalog: DataFrame) -> DataFrame:
    """Chart rows with their track id and whether it came from the cache.

    Rows that neither resolves are dropped; chart order and repeated ids are kept.
    Keeps ``artist_key``/``song_key`` for the cache save.
    """
    lookup = track_cache_lookup(chart, cache)
    found = catalog_prefix_match(track_cache_misses(lookup), catalog)
    out = lookup.join(found.select(*KEYS, F.col("song_id").alias("found_id")), KEYS, "left")
    return (out.withColumn("song_id", F.coalesce("cached_id", "found_id"))
               .withColumn("from_cache", F.col("cached_id").isNotNull())
               .where(F.col("song_id").isNotNull())
               .drop("cached_id", "found_id"))


def unresolved_report(chart: DataFrame, resolved: DataFrame) -> DataFrame:
    """Chart rows that did not resolve, with their keys, the failed request and why."""
    rest = with_keys(chart).join(resolved.select("spec_no", "rank"), ["spec_no", "rank"],
                                 "left_anti")
    reason = (F.when(F.col("artist").isNull() | F.col("song").isNull(), "null_name")
               .when(strip_space(F.col("song_key")) == "", "empty_title")
               .otherwise("no_match"))
    return rest.select("spec_no", "rank", "artist", "song", "artist_key", "song_key",
                       search_query(F.col("artist_key"), F.col("song_key")).alias("query"),
                       reason.alias("reason"))


def resolution_rate(chart: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per chart: rows resolved by the cache, by the catalogue, and not at all."""
    joined = chart.select("spec_no", "rank").join(
        resolved.select("spec_no", "rank", "from_cache"), ["spec_no", "rank"], "left")
    agg = joined.groupBy("spec_no").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("from_cache")).alias("n_cache"),
        F.count_if(~F.col("from_cache")).alias("n_catalog"))
    return agg.select(
        "spec_no", "n_rows", "n_cache", "n_catalog",
        (F.col("n_rows") - F.col("n_cache") - F.col("n_catalog")).alias("n_unresolved"),
        ((F.col("n_cache") + F.col("n_catalog")) / F.col("n_rows")).cast("double")
        .alias("resolved_share"))


def track_airplay(plays: DataFrame, cache: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays, stations, names and first and last play time of every played track.

    Plays are added up by name and station before names are resolved.  All plays
    whose name does not resolve share the row with a NULL song_id.
    """
    names = materialize(with_keys(plays.groupBy("artist", "song", "station").agg(
        F.count(F.lit(1)).alias("n"), F.min("play_time").alias("first"), F.max("play_time").alias("last"))))
    keys = names.select(*KEYS).where("artist_key is not null and song_key is not null").distinct()
    lookup = materialize(keys.join(cache_index(cache), KEYS, "left"))
    misses = lookup.where("cached_id is null").select(*KEYS)
    found = catalog_prefix_match(misses, catalog).select(*KEYS, "song_id")
    ids = lookup.where("cached_id is not null").select(*KEYS, F.col("cached_id").alias("song_id")).unionByName(found)
    return names.join(ids, KEYS, "left").groupBy("song_id").agg(
        F.sum("n").alias("n_plays"), F.count_distinct("station").alias("n_stations"), F.count_distinct(F.struct("artist", "song")).alias("n_names"),
        F.min("first").alias("first_play"), F.max("last").alias("last_play"))
