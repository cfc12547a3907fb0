"""Rank per-song counts into charts.

Every ordering ends with artist and song ascending, NULL first, so ranks are
total and reproducible.  String order is binary UTF-8, i.e. code point order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinlog.functions.tiebreak import week_number, weekly_hash
from spinlog.functions.timekeys import WEEK
from spinlog.operators.counts import count_plays, counts_by_period, trailing_window
from spinlog.session import materialize


def song_order(tiebreak: str | None = None) -> list[Column]:
    order = [F.col("play_count").desc()]
    if tiebreak is not None:
        order.append(F.col(tiebreak).asc_nulls_first())
    return order + [F.col("artist").asc_nulls_first(), F.col("song").asc_nulls_first()]


def number_in_order(df: DataFrame, by: list[str], order: list[Column],
                    col: str = "rank") -> DataFrame:
    """Number the rows of each ``by`` group 1, 2, ... in ``order``, without a per-group task.

    A window partitioned by the group would sort a whole group in one task, so
    one hot group (a station with a third of all songs) would stall the job.
    Instead the rows are range-partitioned and sorted on (group, order), which
    splits a large group over many tasks; each row's position within its task
    is kept in a checkpointed copy, and a row's number is its position plus the
    count of the group's rows in earlier tasks.  That count comes from a table
    of at most (tasks + groups) rows.  ``order`` must be total within a group.
    """
    keys = [F.col(c).asc() for c in by] + list(order)
    placed = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("_task", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    placed = materialize(placed)
    per_task = placed.groupBy("_task", *by).agg(F.count(F.lit(1)).alias("_n"),
                                                F.min("_pos").alias("_first"))
    earlier = Window.partitionBy(*by).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    out = placed.join(offsets.select("_task", *by, "_before", "_first"), ["_task", *by])
    number = (F.col("_before") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("long")
    return out.withColumn(col, number).drop("_task", "_pos", "_before", "_first")


def rank_songs(counts: DataFrame, by: list[str], tiebreak: str | None = None,
               limit: int | None = None, rank_col: str = "rank") -> DataFrame:
    """Number songs 1, 2, ... per ``by`` group in chart order.

    With a literal ``limit`` Spark plans a group limit that keeps only the top
    rows of each group on the map side, so only ``limit`` rows per group and
    map task cross the shuffle.  Without a limit every song keeps a rank, and
    the numbering is spread over many tasks (see ``number_in_order``).
    """
    if limit is None:
        return number_in_order(counts, by, song_order(tiebreak), rank_col)
    w = Window.partitionBy(*by).orderBy(*song_order(tiebreak))
    ranked = counts.withColumn(rank_col, F.row_number().over(w).cast("long"))
    return ranked.where(F.col(rank_col) <= F.lit(int(limit)))


def with_weekly_tiebreak(df: DataFrame, as_of: int, col: str = "tiebreak") -> DataFrame:
    return df.withColumn(col, weekly_hash(F.col("artist"), F.col("song"), week_number(as_of)))


def weekly_tiebreak(plays: DataFrame, as_of: int) -> DataFrame:
    """The tie-break number of every distinct played (artist, song) for one week."""
    week = week_number(as_of)
    return (plays.select("artist", "song").distinct()
            .select("artist", "song", F.lit(week).cast("long").alias("week"),
                    weekly_hash(F.col("artist"), F.col("song"), week).alias("tiebreak")))


def chart_rank_rotating(counts: DataFrame, as_of: int, by: tuple[str, ...] = ("station",),
                        limit: int | None = None) -> DataFrame:
    """Rank by plays, then the weekly hash, then names; no limit unless given."""
    ranked = rank_songs(with_weekly_tiebreak(counts, as_of), list(by), "tiebreak", limit)
    return ranked.select(*by, "rank", "artist", "song", "play_count", "tiebreak")


def chart_top_k(counts: DataFrame, k: int = 200, by: tuple[str, ...] = ("station",)) -> DataFrame:
    """The k most played songs per group, ties ordered by names."""
    return rank_songs(counts, list(by), None, k).select(*by, "rank", "artist", "song", "play_count")


def build_charts(plays: DataFrame, specs: DataFrame, as_of: int,
                 max_limit: int | None = None) -> DataFrame:
    """Every chart of ``specs`` (spec_no, station, period, tiebreak, candidate_limit).

    All periods are counted in one pass over the play log, and the counted rows
    are kept once for both rankings.  Specs with a candidate limit are ranked
    with a literal group limit (``max_limit``, the largest limit among them) so
    their ranking stays map-side; unlimited specs get a full ranking spread
    over many tasks.
    """
    counts = counts_by_period(plays, as_of, specs)
    chart_rows = counts.join(
        specs.select("spec_no", "station", "period", "tiebreak", "candidate_limit"),
        ["station", "period"])
    # Both the limited and the unlimited rankings read these rows: compute once.
    chart_rows = materialize(chart_rows.withColumn(
        "tb", F.when(F.col("tiebreak"), weekly_hash(F.col("artist"), F.col("song"),
                                                    week_number(as_of)))))
    cols = ["spec_no", "rank", "artist", "song", "play_count"]
    unlimited = rank_songs(chart_rows.where(F.col("candidate_limit").isNull()),
                           ["spec_no"], "tb")
    limited = rank_songs(chart_rows.where(F.col("candidate_limit").isNotNull()),
                         ["spec_no"], "tb", max_limit)
    limited = limited.where(F.col("rank") <= F.col("candidate_limit"))
    return unlimited.select(*cols).unionByName(limited.select(*cols))


def largest_limit(specs: DataFrame) -> int | None:
    """The largest candidate limit among specs (a scalar read from the config table)."""
    row = specs.agg(F.max("candidate_limit").alias("m")).first()
    return None if row is None or row["m"] is None else int(row["m"])


def network_chart(plays: DataFrame, as_of: int, n: int = 100) -> DataFrame:
    """The n most played songs of the week over all stations together.

    Counts are first taken per (artist, song, station) so the station tally is
    a second, small aggregation; the top n is a per-partition top-n merged on
    one task (n rows per partition), not a global sort.
    """
    per_station = count_plays(plays, trailing_window(as_of), ["artist", "song", "station"])
    per_song = (per_station.groupBy("artist", "song")
                .agg(F.sum("play_count").cast("long").alias("play_count"),
                     F.count(F.lit(1)).cast("long").alias("stations")))
    top = (with_weekly_tiebreak(per_song, as_of)
           .orderBy(*song_order("tiebreak")).limit(n))
    w = Window.orderBy(*song_order("tiebreak"))
    return top.select(F.row_number().over(w).cast("long").alias("rank"),
                      "artist", "song", "play_count", "stations")


def chart_week_over_week(plays: DataFrame, as_of: int) -> DataFrame:
    """This week's chart against last week's (historical, bounded) chart.

    Both are ranked without limit with their own week's hash, then lined up by
    one aggregation over (station, artist, song) instead of a full outer join.
    """
    before_as_of = as_of - WEEK
    now = chart_rank_rotating(count_plays(plays, trailing_window(as_of)), as_of)
    before = chart_rank_rotating(count_plays(plays, trailing_window(before_as_of, bounded=True)),
                                 before_as_of)
    both = (now.select("station", "artist", "song", F.col("rank").alias("rank_now"),
                       F.lit(None).cast("long").alias("rank_before"))
            .unionByName(before.select("station", "artist", "song",
                                       F.lit(None).cast("long").alias("rank_now"),
                                       F.col("rank").alias("rank_before"))))
    lined = both.groupBy("station", "artist", "song").agg(
        F.max("rank_now").alias("rank_now"), F.max("rank_before").alias("rank_before"))
    return lined.select(
        "station", "artist", "song", "rank_now", "rank_before",
        (F.col("rank_before") - F.col("rank_now")).alias("movement"),
        F.when(F.col("rank_before").isNull(), "new")
         .when(F.col("rank_now").isNull(), "dropped").otherwise("stayed").alias("status"))


def weekly_counts(plays: DataFrame, as_of: int) -> DataFrame:
    """Plays per song for every week that ends a whole number of weeks before ``as_of``.

    Both ends of a week belong to it, so a play exactly between two weeks counts
    in both.  Plays without a time or after ``as_of`` count in none.
    """
    age = F.lit(as_of) - F.col("play_time")
    end = F.lit(as_of) - F.floor(age / WEEK) * WEEK
    ends = F.when((age % WEEK == 0) & (age > 0), F.array(end, end + WEEK)).otherwise(F.array(end))
    timed = plays.where(age >= 0).select("station", "artist", "song", F.explode(ends).alias("chart_time"))
    return timed.groupBy("station", "chart_time", "artist", "song").agg(F.count(F.lit(1)).alias("play_count"))


def chart_history(plays: DataFrame, as_of: int, limit: int | None = None) -> DataFrame:
    """Every station's chart of every week, each ranked with its own week's hash."""
    week = F.floor(F.col("chart_time") / WEEK)
    counts = weekly_counts(plays, as_of).withColumn("tiebreak", weekly_hash(F.col("artist"), F.col("song"), week))
    return rank_songs(counts, ["station", "chart_time"], "tiebreak", limit).select("station", "chart_time", "rank", "artist", "song", "play_count")


def chart_trends(charts: DataFrame) -> DataFrame:
    """Each song's career in the charts of its station: entry, peak, weeks, longest run and returns.

    A run goes on from one of the station's charts to the next it has, however
    many weeks lie between them.
    """
    of_station = Window.partitionBy("station").orderBy("chart_time")
    turns = charts.select("station", "chart_time").distinct().withColumn("turn", F.row_number().over(of_station))
    song = ["station", "artist", "song"]
    # Within a run, the number of the chart and that of the song's appearance grow together.
    placed = charts.join(turns, ["station", "chart_time"]).withColumn(
        "run", F.col("turn") - F.row_number().over(Window.partitionBy(*song).orderBy("chart_time")))
    runs = placed.groupBy(*song, "run").agg(
        F.count(F.lit(1)).alias("length"), F.min("chart_time").alias("first"), F.max("chart_time").alias("last"), F.min(F.struct("rank", "chart_time")).alias("peak"))
    return runs.groupBy(*song).agg(
        F.min("first").alias("first_chart"), F.max("last").alias("last_chart"), F.sum("length").alias("weeks"), F.min("peak").alias("peak"),
        F.max("length").alias("longest_run"), (F.count(F.lit(1)) - 1).alias("returns")).select(
        *song, "first_chart", "last_chart", "weeks", F.col("peak.rank").alias("peak_rank"), F.col("peak.chart_time").alias("peak_chart"), "longest_run", "returns")


def rotation_depth(counts: DataFrame) -> DataFrame:
    """How many songs make up half and nine tenths of a station's plays in each week.

    Songs are first counted by their number of plays; a week has few such numbers,
    however many songs it has.
    """
    week = ["station", "chart_time"]
    levels = counts.groupBy(*week, "play_count").agg(F.count(F.lit(1)).alias("songs"))
    above = Window.partitionBy(*week).orderBy(F.desc("play_count")).rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy(*week)
    plays = F.col("play_count") * F.col("songs")
    levels = levels.select(*week, "play_count", "songs", F.sum(plays).over(total).alias("n_plays"), F.sum("songs").over(total).alias("n_songs"),
                           F.coalesce(F.sum(plays).over(above), F.lit(0)).alias("plays_above"), F.coalesce(F.sum("songs").over(above), F.lit(0)).alias("songs_above"))

    def songs_for(tenths: int) -> Column:
        # Whole numbers throughout, so that a share of exactly so many tenths is enough.
        missing = tenths * F.col("n_plays") - 10 * F.col("plays_above")
        more = F.ceil(missing / (10 * F.col("play_count")))
        return F.min(F.when((missing > 0) & (more <= F.col("songs")), F.col("songs_above") + more))

    return levels.groupBy(*week).agg(F.first("n_plays").alias("n_plays"), F.first("n_songs").alias("n_songs"), songs_for(5).alias("songs_50"), songs_for(9).alias("songs_90"))
