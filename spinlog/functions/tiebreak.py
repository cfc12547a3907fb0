"""The weekly rotating tie-break number of a song."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spinlog.functions.timekeys import WEEK

# A missing name is rendered the way the original chart job formatted it.
NULL_NAME = "None"


def week_number(as_of: int) -> int:
    """Weeks since the epoch; the number changes on Thursdays 00:00 UTC."""
    return as_of // WEEK


def weekly_hash(artist: Column, song: Column, week: Column | int) -> Column:
    """First six hex digits of MD5(artist || song || week), as an integer.

    The value lies in 0..16777215 and is not unique; it only rotates the order
    of equally played songs from one week to the next.
    """
    week_col = week if isinstance(week, Column) else F.lit(int(week))
    text = F.concat(F.coalesce(artist, F.lit(NULL_NAME)),
                    F.coalesce(song, F.lit(NULL_NAME)),
                    week_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 6), 16, 10).cast("long")
