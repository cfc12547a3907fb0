"""Resolution and publishing jobs: charts to track ids to playlists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlog.operators import charts as C
from spinlog.operators import playlists as L
from spinlog.operators import plays as P
from spinlog.operators import matcher as M
from spinlog.operators import resolve as R
from spinlog.plans import CHART_TIME
from spinlog.session import materialize, work_folder
from spinlog.sources.store import VersionedTable
from spinlog.sources.tables import PLAYLISTS, TRACK_CACHE, TableFolder


def _charts(t: TableFolder, as_of: int, plays: DataFrame | None = None) -> DataFrame:
    """Chart rows, computed once: resolution reads them in several branches."""
    specs = t.chart_specs
    log = P.play_log(t.snapshots, t.stations) if plays is None else plays
    return materialize(C.build_charts(log, specs, as_of, C.largest_limit(specs)))


def _max_size(specs: DataFrame) -> int | None:
    row = specs.agg(F.max("size").alias("m")).first()
    return None if row is None or row["m"] is None else int(row["m"])


def track_cache_lookup(spark: SparkSession, folder: str, as_of: int = CHART_TIME) -> DataFrame:
    """Every chart row's cleaned names and the cached id, if any."""
    t = TableFolder(spark, folder)
    return R.track_cache_lookup(_charts(t, as_of), t.track_cache).select(
        "spec_no", "rank", "artist_key", "song_key", "cached_id")


def track_cache_misses(spark: SparkSession, folder: str, as_of: int = CHART_TIME) -> DataFrame:
    """Distinct chart names the cache does not resolve."""
    t = TableFolder(spark, folder)
    return R.track_cache_misses(R.track_cache_lookup(_charts(t, as_of), t.track_cache))


def search_requests(spark: SparkSession, folder: str, as_of: int = CHART_TIME) -> DataFrame:
    """One catalogue search request per cache miss."""
    t = TableFolder(spark, folder)
    return R.search_requests(R.track_cache_misses(
        R.track_cache_lookup(_charts(t, as_of), t.track_cache)))


def catalog_prefix_match(spark: SparkSession, folder: str, as_of: int = CHART_TIME) -> DataFrame:
    """The best catalogue track of each cache miss."""
    t = TableFolder(spark, folder)
    misses = R.track_cache_misses(R.track_cache_lookup(_charts(t, as_of), t.track_cache))
    return R.catalog_prefix_match(misses, t.track_catalog)


def _resolved(t: TableFolder, as_of: int, plays: DataFrame | None = None,
              cache: DataFrame | None = None):
    chart = _charts(t, as_of, plays)
    resolved = R.resolve_tracks(chart, t.track_cache if cache is None else cache, t.track_catalog)
    return chart, resolved


def track_resolve(spark: SparkSession, folder: str, as_of: int = CHART_TIME) -> DataFrame:
    """Each chart row's track id, from the cache or the catalogue; unresolved rows left out."""
    _, resolved = _resolved(TableFolder(spark, folder), as_of)
    return resolved.select("spec_no", "rank", "song_id", "from_cache")


def unresolved_report(spark: SparkSession, folder: str, as_of: int = CHART_TIME) -> DataFrame:
    """Chart rows neither the cache nor the catalogue resolves, and why."""
    chart, resolved = _resolved(TableFolder(spark, folder), as_of)
    return R.unresolved_report(chart, resolved)


def track_resolution_rate(spark: SparkSession, folder: str, as_of: int = CHART_TIME) -> DataFrame:
    """Per chart, the shares resolved by the cache, by the catalogue and not at all."""
    chart, resolved = _resolved(TableFolder(spark, folder), as_of)
    return R.resolution_rate(chart, resolved)


def _placed(t: TableFolder, as_of: int, plays: DataFrame | None = None,
            cache: DataFrame | None = None) -> DataFrame:
    _, resolved = _resolved(t, as_of, plays, cache)
    specs = t.chart_specs
    return L.first_n_resolved(resolved, specs, _max_size(specs))


def first_n_resolved(spark: SparkSession, folder: str, as_of: int = CHART_TIME) -> DataFrame:
    """The first ``size`` resolved rows of each chart, by playlist position."""
    placed = _placed(TableFolder(spark, folder), as_of)
    return placed.select("spec_no", "position", "rank", "song_id", "from_cache")


def playlist_duplicate_tracks(spark: SparkSession, folder: str, as_of: int = CHART_TIME) -> DataFrame:
    """Playlists that would hold one track id at several positions."""
    return L.playlist_duplicate_tracks(_placed(TableFolder(spark, folder), as_of))


def playlist_get_or_create(spark: SparkSession, folder: str) -> DataFrame:
    """The playlist each chart fills: reused by exact name, or created."""
    t = TableFolder(spark, folder)
    return L.playlist_get_or_create(t.chart_specs, t.playlists)


def playlist_assemble(spark: SparkSession, folder: str, as_of: int = CHART_TIME) -> DataFrame:
    """Each chart's playlist id, ordered track ids and count."""
    t = TableFolder(spark, folder)
    targets = L.playlist_get_or_create(t.chart_specs, t.playlists)
    out = L.playlist_assemble(targets, _placed(t, as_of))
    return out.select("spec_no", "playlist_id", "track_ids", "n_tracks")


def track_cache_upsert(spark: SparkSession, folder: str, as_of: int = CHART_TIME,
                       out: str | None = None) -> DataFrame:
    """Save the placed catalogue matches as a new version of the name cache; returns that version."""
    t = TableFolder(spark, folder)
    cache = VersionedTable(spark, out or work_folder(spark, "track_cache"), TRACK_CACHE)
    return cache.read(cache.save(L.track_cache_upsert(t.track_cache, _placed(t, as_of))))


def cache_eviction_report(spark: SparkSession, folder: str, as_of: int = CHART_TIME) -> DataFrame:
    """Cached names a save would overwrite under a new spelling."""
    t = TableFolder(spark, folder)
    new = L.track_cache_upsert(t.track_cache, _placed(t, as_of))
    return L.cache_eviction_report(t.track_cache, new)


class PublishTargets:
    """Where a publishing run saves its results: cache, directory and playlist contents."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.cache = VersionedTable(spark, f"{self.root}/track_cache", TRACK_CACHE)
        self.directory = VersionedTable(spark, f"{self.root}/playlists", PLAYLISTS)
        self.contents = VersionedTable(spark, f"{self.root}/playlist_contents")
        self.placed = VersionedTable(spark, f"{self.root}/placed")


def publish(spark: SparkSession, t: TableFolder, targets: PublishTargets, as_of: int,
            snapshots: DataFrame | None = None, resume: bool = False, plays: DataFrame | None = None) -> DataFrame:
    """Resolve, cut and assemble every chart, then save cache, directory and contents.

    Charts count ``plays``, a play log, or else those in ``snapshots``, by default the given ones.

    The cache and the directory are read as given in the tables, so repeating a
    run on the same inputs saves the same tables again.  With ``resume`` they are
    those that the last run saved, where there was one.  Either way, playlists
    that no spec targets and those created by earlier runs stay as they are.
    """
    saved_cache, saved_directory = targets.cache.read(), targets.directory.read()
    cache = saved_cache if resume and saved_cache is not None else t.track_cache
    directory = saved_directory if resume and saved_directory is not None else t.playlists
    if plays is None and snapshots is not None:
        plays = P.play_log(snapshots, t.stations)
    return save_playlists(t.chart_specs, _placed(t, as_of, plays, cache), cache, directory, targets)


def save_playlists(specs: DataFrame, placed: DataFrame, cache: DataFrame, directory: DataFrame, targets: PublishTargets) -> DataFrame:
    """Fill each spec's playlist with its placed rows and save cache, directory and contents; returns the playlists."""
    # Everything saved is derived from one copy of the placed rows and of the lists.
    placed = targets.placed.read(targets.placed.save(placed))
    published = materialize(L.playlist_assemble(L.playlist_get_or_create(specs, directory), placed))
    new_directory = L.extend_directory(directory, targets.directory.read(), published)
    new_contents = L.playlist_replace(targets.contents.read(), published)
    targets.cache.save(L.track_cache_upsert(cache, placed))
    targets.directory.save(new_directory)
    targets.contents.save(new_contents)
    return published.select("spec_no", "name", "playlist_id", "created", "track_ids", "n_tracks", "n_cached")


def playlist_publish(spark: SparkSession, folder: str, as_of: int = CHART_TIME,
                     out: str | None = None) -> DataFrame:
    """Fill every chart's playlist and save the cache, directory and contents."""
    targets = PublishTargets(spark, out or work_folder(spark, "publish"))
    return publish(spark, TableFolder(spark, folder), targets, as_of).drop("n_cached")


def playlist_replace(spark: SparkSession, folder: str, contents: DataFrame, as_of: int = CHART_TIME,
                     out: str | None = None) -> DataFrame:
    """What every playlist of the directory holds after a publishing run.

    ``contents`` (playlist_id, track_ids, n_tracks) is what playlists held before
    the first run that saves under ``out``.
    """
    targets = PublishTargets(spark, out or work_folder(spark, "publish"))
    targets.contents.seed(contents)
    publish(spark, TableFolder(spark, folder), targets, as_of)
    return L.directory_contents(targets.directory.read(), targets.contents.read())


def track_airplay(spark: SparkSession, folder: str) -> DataFrame:
    """Airplay of every track over all stations and spellings; names that resolve to none share a row."""
    t = TableFolder(spark, folder)
    return R.track_airplay(P.play_log(t.snapshots, t.stations), t.track_cache, t.track_catalog)


def _matcher(t: TableFolder):
    """The scorer trained on cached names outside the held-out share, and all labelled pairs."""
    pairs = materialize(M.training_pairs(t.track_cache, t.track_catalog))
    return M.fit_scorer(pairs.where(~M.held_out(pairs))), pairs


def learned_track_matcher(spark: SparkSession, folder: str, as_of: int = CHART_TIME,
                          min_score: float = 0.5) -> DataFrame:
    """Learned picks for chart names that neither the cache nor the prefix search resolves."""
    t = TableFolder(spark, folder)
    model = M.fit_scorer(materialize(M.training_pairs(t.track_cache, t.track_catalog)))
    lookup = R.track_cache_lookup(_charts(t, as_of), t.track_cache)
    misses = R.track_cache_misses(lookup)
    found = R.catalog_prefix_match(misses, t.track_catalog)
    rest = misses.join(found, R.KEYS, "left_anti").select(*R.KEYS)
    played = lookup.join(rest, R.KEYS, "left_semi").select(*R.KEYS, "artist", "song").distinct()
    scored = M.score(model, M.with_features(M.candidates(played, t.track_catalog)))
    return M.best_pick(rest, scored, min_score)


def learned_matcher_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Top-1 accuracy of the learned scorer on held-out cached names."""
    t = TableFolder(spark, folder)
    model, pairs = _matcher(t)
    return M.top1_accuracy(M.score(model, pairs.where(M.held_out(pairs))))


def matcher_picks_applied(spark: SparkSession, folder: str, as_of: int = CHART_TIME,
                          out: str | None = None) -> DataFrame:
    """Publish playlists with learned picks for names that cache and search miss; returns every chart row with its source.

    Learned picks are placed like other tracks but not saved into the cache,
    which keeps only what the search confirmed.
    """
    t = TableFolder(spark, folder)
    chart = _charts(t, as_of)
    resolved = materialize(R.resolve_tracks(chart, t.track_cache, t.track_catalog))
    rest = R.with_keys(chart.join(resolved.select("spec_no", "rank"), ["spec_no", "rank"], "left_anti"))
    model = M.fit_scorer(materialize(M.training_pairs(t.track_cache, t.track_catalog)))
    picks = materialize(M.pick_tracks(model, rest.select("artist", "song").distinct(), t.track_catalog))
    learned = rest.join(picks, ["artist", "song"]).withColumn("from_cache", F.lit(None).cast("boolean"))
    found = materialize(resolved.unionByName(learned))
    specs = t.chart_specs
    targets = PublishTargets(spark, out or work_folder(spark, "publish"))
    save_playlists(specs, L.first_n_resolved(found, specs, _max_size(specs)), t.track_cache, t.playlists, targets)
    source = F.when(F.col("from_cache"), "cache").when(~F.col("from_cache"), "search").when(F.col("song_id").isNotNull(), "learned")
    placed = targets.placed.read().select("spec_no", "rank", "position")
    return (chart.join(found.select("spec_no", "rank", "song_id", "from_cache"), ["spec_no", "rank"], "left").join(placed, ["spec_no", "rank"], "left")
            .select("spec_no", "rank", "artist", "song", "song_id", source.alias("source"), "position"))
