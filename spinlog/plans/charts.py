"""Count and chart jobs over the play log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlog.functions.timekeys import WEEK
from spinlog.operators import charts as C
from spinlog.operators import counts as N
from spinlog.operators import plays as P
from spinlog.plans import CHART_TIME, HISTORICAL_CHART_TIME
from spinlog.session import materialize
from spinlog.sources.tables import TableFolder


def _plays(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return P.play_log(t.snapshots, t.stations)


def counts_trailing(spark: SparkSession, folder: str, as_of: int = CHART_TIME,
                    days: int = 7) -> DataFrame:
    """Plays per song from seven days before the run on, later plays included."""
    return N.counts_trailing(_plays(spark, folder), as_of, days)


def counts_trailing_as_of(spark: SparkSession, folder: str,
                          as_of: int = HISTORICAL_CHART_TIME, days: int = 7) -> DataFrame:
    """Historical weekly counts: only plays in [as_of - days, as_of]."""
    return N.counts_trailing(_plays(spark, folder), as_of, days, bounded=True)


def counts_year_2017(spark: SparkSession, folder: str) -> DataFrame:
    """2017 counts with the shifted, inclusive year bounds."""
    return N.counts_year(_plays(spark, folder), 2017, "shifted")


def counts_year_2018(spark: SparkSession, folder: str) -> DataFrame:
    """2018 counts with the shifted, inclusive year bounds."""
    return N.counts_year(_plays(spark, folder), 2018, "shifted")


def counts_year_calendar(spark: SparkSession, folder: str,
                         years: tuple[int, ...] = (2017, 2018)) -> DataFrame:
    """Half-open calendar-year counts for several years."""
    out = N.counts_calendar_years(_plays(spark, folder), list(years))
    return out.select(F.col("year").cast("int"), "station", "artist", "song", "play_count")


def counts_all_time(spark: SparkSession, folder: str) -> DataFrame:
    """Counts over all history, plays without a time included."""
    return N.counts_all_time(_plays(spark, folder))


def weekly_tiebreak(spark: SparkSession, folder: str, as_of: int = CHART_TIME) -> DataFrame:
    """The week's tie-break number of every played song."""
    return C.weekly_tiebreak(_plays(spark, folder), as_of)


def chart_rank_rotating(spark: SparkSession, folder: str, as_of: int = CHART_TIME) -> DataFrame:
    """Each station's full weekly ranking with the weekly hash tie-break."""
    return C.chart_rank_rotating(N.counts_trailing(_plays(spark, folder), as_of), as_of)


def chart_top_k(spark: SparkSession, folder: str, as_of: int = CHART_TIME,
                k: int = 200) -> DataFrame:
    """Each station's k most played songs of the week, ties by name."""
    return C.chart_top_k(N.counts_trailing(_plays(spark, folder), as_of), k)


def weekly_top100(spark: SparkSession, folder: str, as_of: int = CHART_TIME,
                  n: int = 100) -> DataFrame:
    """Each station's 100 most played songs of the week, hash tie-break."""
    ranked = C.chart_rank_rotating(N.counts_trailing(_plays(spark, folder), as_of), as_of,
                                   limit=n)
    return ranked.select("station", "rank", "artist", "song", "play_count")


def chart_build(spark: SparkSession, folder: str, as_of: int = CHART_TIME) -> DataFrame:
    """Every chart of chart_specs, ranked with its tie-break and candidate limit."""
    t = TableFolder(spark, folder)
    specs = t.chart_specs
    return C.build_charts(P.play_log(t.snapshots, t.stations), specs, as_of,
                          C.largest_limit(specs))


def network_chart(spark: SparkSession, folder: str, as_of: int = CHART_TIME,
                  n: int = 100) -> DataFrame:
    """The week's top songs over all stations together."""
    return C.network_chart(_plays(spark, folder), as_of, n)


def chart_week_over_week(spark: SparkSession, folder: str, as_of: int = CHART_TIME) -> DataFrame:
    """Rank movement between last week's and this week's charts."""
    recent = _plays(spark, folder).where(F.col("play_time") >= as_of - 2 * WEEK)
    return C.chart_week_over_week(materialize(recent), as_of)


def chart_history(spark: SparkSession, folder: str, as_of: int = CHART_TIME) -> DataFrame:
    """Every station's full weekly chart for every week of stored history."""
    return C.chart_history(_plays(spark, folder), as_of)


def chart_trends(spark: SparkSession, folder: str, as_of: int = CHART_TIME, n: int = 100) -> DataFrame:
    """Every song's career in its station's weekly top ``n``."""
    return C.chart_trends(materialize(C.chart_history(_plays(spark, folder), as_of, limit=n)))


def station_rotation_depth(spark: SparkSession, folder: str, as_of: int = CHART_TIME) -> DataFrame:
    """Per station and week, how many songs make up half and nine tenths of the plays."""
    return C.rotation_depth(C.weekly_counts(_plays(spark, folder), as_of))
