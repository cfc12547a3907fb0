"""Parsing of station pages and clock feeds.

Regular expressions are Java patterns run inside Spark; ``\\z`` anchors the
true end of the text (``$`` would also match before a final newline).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spinlog.functions.text import strip_space
from spinlog.functions.timekeys import date_epoch

# The element whose options list the feed's dates, and its options.  An option
# ends at its closing tag, the next option or the end of the element.
DATE_SELECT = (r"(?is)<([a-z][a-z0-9]*)\b[^>]*?\sid\s*=\s*[\"']?playlist-select[\"']?"
               r"(?:\s[^>]*)?>(.*?)</\1\s*>")
OPTION = r"(?is)<option\b[^>]*>(.*?)(?:</option\s*>|(?=<option\b)|\z)"
TAG = r"<[^>]*>"
# Accepted date forms, e.g. 'January 15, 2018' and 'Jan 15, 2018'.
DATE_FORMATS = ("MMMM d, yyyy", "MMM d, yyyy")

# A callback wrapper: name(...) with an optional ';' and white space around.
JSONP = r"(?s)^\s*[\w$.]+\((.*)\)\s*;?\s*\z"

# Clock as the feed's own reader takes it: H:MM with an AM/PM suffix that is
# required but ignored; hour 0-23, minute 0-59.
CLOCK_AS_READ = r"^(\d{1,2}):(\d{1,2})([AaPp][Mm])\z"
# Clock read as a real 12-hour clock: hour 1-12, two minute digits.
CLOCK_12H = r"^(\d{1,2}):(\d{2})([AaPp][Mm])\z"


def option_text(html: Column, index: int = 2) -> Column:
    """Stripped text of the ``index``-th option (0-based) of the date selector."""
    inner = F.regexp_extract(html, DATE_SELECT, 2)
    has_select = html.rlike(DATE_SELECT)
    options = F.regexp_extract_all(inner, F.lit(OPTION), 1)
    text = F.try_element_at(options, F.lit(index + 1))
    return F.when(has_select, strip_space(F.regexp_replace(text, TAG, "")))


def parse_feed_date(text: Column) -> Column:
    """A date in one of the accepted forms, else NULL."""
    return F.coalesce(*[F.try_to_date(text, f) for f in DATE_FORMATS])


def page_date(html: Column, index: int = 2) -> Column:
    return parse_feed_date(option_text(html, index))


def page_epoch(html: Column, index: int = 2) -> Column:
    return date_epoch(page_date(html, index))


def unwrap_jsonp(body: Column) -> Column:
    """The text inside the outer callback wrapper, or NULL if there is none."""
    return F.get(F.regexp_extract_all(body, F.lit(JSONP), 1), F.lit(0))


def clock_seconds(clock: Column, meridiem: str = "ignore") -> Column:
    """Seconds after midnight of a clock text, or NULL when it is not valid.

    ``meridiem="ignore"`` reads '03:15PM' as 03:15 (11700) and accepts
    24-hour values such as '15:15PM'; ``meridiem="apply"`` reads a 12-hour
    clock, so '03:15PM' is 54900 and '12:05AM' is 300.
    """
    # The pattern is matched once; a clock that fits it has its numbers around the colon.
    after = F.substring_index(clock, ":", -1)
    h = F.substring_index(clock, ":", 1).try_cast("long")
    m = F.substr(after, F.lit(1), F.length(after) - 2).try_cast("long")
    if meridiem == "ignore":
        ok = clock.rlike(CLOCK_AS_READ) & (h <= 23) & (m <= 59)
        return F.when(ok, h * 3600 + m * 60)
    if meridiem == "apply":
        pm = F.upper(clock_suffix(clock)) == "PM"
        ok = clock.rlike(CLOCK_12H) & (h >= 1) & (h <= 12) & (m <= 59)
        hour24 = F.pmod(h, F.lit(12)) + F.when(pm, 12).otherwise(0)
        return F.when(ok, hour24 * 3600 + m * 60)
    raise ValueError(f"unknown meridiem {meridiem!r}")


def clock_suffix(clock: Column) -> Column:
    """The last two characters of a clock, case kept (NULL for a NULL clock)."""
    return F.right(clock, F.lit(2))
