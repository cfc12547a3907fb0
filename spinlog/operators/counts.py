"""Per-song play counts over the chart periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlog.functions.timekeys import DAY, calendar_year_bounds, shifted_year_bounds, shifted_years, utc_day, year_start

SONG_KEY = ["station", "artist", "song"]


def count_plays(plays: DataFrame, where: Column | None = None,
                keys: list[str] | None = None) -> DataFrame:
    """Plays per (station, artist, song); exact grouping, NULL names grouped together."""
    rows = plays if where is None else plays.where(where)
    return rows.groupBy(*(keys or SONG_KEY)).agg(F.count(F.lit(1)).alias("play_count"))


def trailing_window(as_of: int, days: int = 7, bounded: bool = False) -> Column:
    """Plays from ``days`` days before ``as_of``; later plays too unless ``bounded``."""
    pt = F.col("play_time")
    cond = pt >= F.lit(as_of - days * DAY)
    if bounded:
        cond = cond & (pt <= F.lit(as_of))
    return cond


def counts_trailing(plays: DataFrame, as_of: int, days: int = 7,
                    bounded: bool = False) -> DataFrame:
    """Rolling-week counts.  With ``bounded`` the chart is historical: no later plays."""
    return count_plays(plays, trailing_window(as_of, days, bounded))


def counts_year(plays: DataFrame, year: int, bounds: str = "shifted") -> DataFrame:
    """Counts for one year.

    ``bounds="shifted"``: 1 January 00:00:01 to the next 1 January 00:00:01,
    both inclusive (a play at 00:00:01 counts in two years).
    ``bounds="calendar"``: the half-open calendar year.
    """
    pt = F.col("play_time")
    if bounds == "shifted":
        lo, hi = shifted_year_bounds(year)
        cond = pt.between(lo, hi)
    elif bounds == "calendar":
        lo, hi = calendar_year_bounds(year)
        cond = (pt >= lo) & (pt < hi)
    else:
        raise ValueError(f"unknown bounds {bounds!r}")
    return count_plays(plays, cond)


def counts_calendar_years(plays: DataFrame, years: list[int]) -> DataFrame:
    """Half-open calendar-year counts for several years in one pass."""
    year = F.year(utc_day(F.col("play_time")))
    return count_plays(plays.withColumn("year", year),
                       year.isin(list(years)), ["year"] + SONG_KEY)


def counts_all_time(plays: DataFrame) -> DataFrame:
    """Counts over all history; plays without a time count here too."""
    return count_plays(plays)


def period_labels(as_of: int) -> Column:
    """Every chart period a play belongs to: 'all', 'week' and its shifted years."""
    pt = F.col("play_time")
    labels = F.array_union(F.array(F.lit("all")), shifted_years(pt))
    return F.when(pt >= F.lit(as_of - 7 * DAY), F.array_union(labels, F.array(F.lit("week")))) \
            .otherwise(labels)


def counts_by_period(plays: DataFrame, as_of: int, wanted: DataFrame | None = None) -> DataFrame:
    """Counts for every (station, period) in one scan of the play log.

    A song's plays are first added up by year, by whether they lie on the second that
    two years share, and by whether they are recent.  All plays of such a sum fall in
    the same periods, so only the sums are tagged with them, not every play.
    ``wanted`` (station, period) restricts the tags.
    """
    before = F.col("play_time") - F.lit(1)
    year = F.year(utc_day(before))
    sums = plays.groupBy(*SONG_KEY, year.alias("year"), (before == year_start(year)).alias("shared"),
                         (F.col("play_time") >= F.lit(as_of - 7 * DAY)).alias("recent")).agg(
        F.min("play_time").alias("play_time"), F.count(F.lit(1)).alias("n"))
    tagged = sums.select(*SONG_KEY, "n", F.explode(period_labels(as_of)).alias("period"))
    if wanted is not None:
        tagged = tagged.join(wanted.select("station", "period").distinct(),
                             ["station", "period"], "left_semi")
    return tagged.groupBy("station", "period", "artist", "song").agg(F.sum("n").alias("play_count"))
