"""Name cleaning used to key the track cache and to search the catalogue."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space as a byte-string strip removes it: space, tab, newline,
# carriage return, vertical tab and form feed.
_SPACE = r"[ \t\n\r\x0B\f]"
_NON_ASCII = r"[^\x00-\x7F]"
_EDGE_SPACE = f"^{_SPACE}+|{_SPACE}+$"
_BRACKETED = r"\([^)]*\)"
# What marks a version of a song: bracketed parts, and words after a dash with space around it.
_VERSION = r"\([^)]*\)|\[[^\]]*\]|\s[-\u2013]\s.*$"
# The article removed from titles: capital T, one trailing space, anywhere.
TITLE_ARTICLE = "The "


def ascii_fold(c: Column) -> Column:
    """Delete (not replace) every character above U+007F: 'Café' -> 'Caf'."""
    return F.regexp_replace(c, _NON_ASCII, "")


def strip_space(c: Column) -> Column:
    """Strip leading and trailing white space, tabs and newlines included."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def title_key(c: Column, final_trim: bool = False) -> Column:
    """Clean a title into the cache key form.

    In order: ASCII fold, delete every 'The ', strip, delete every '(...)' span
    holding no ')'.  The strip comes before bracket removal, so 'Glow (Live)'
    keeps a trailing space unless ``final_trim`` strips once more.
    """
    out = ascii_fold(c)
    out = F.replace(out, F.lit(TITLE_ARTICLE), F.lit(""))
    out = strip_space(out)
    out = F.regexp_replace(out, _BRACKETED, "")
    if final_trim:
        out = strip_space(out)
    return out


def artist_key(c: Column) -> Column:
    """Artists get ASCII folding only."""
    return ascii_fold(c)


def match_form(c: Column) -> Column:
    """The form compared in catalogue search: stripped and lower-cased."""
    return F.lower(strip_space(c))


def search_query(artist: Column, title: Column) -> Column:
    """The search request text 'artist:<a> track:<t>*', names inserted unchanged."""
    return F.concat(F.lit("artist:"), artist, F.lit(" track:"), title, F.lit("*"))


def _bare(c: Column) -> Column:
    """Lower-cased words of letters and digits of any script, one space between them."""
    return F.trim(F.regexp_replace(F.lower(c), r"[^\p{L}\p{M}\p{N}]+", " "))


def name_form(c: Column) -> Column:
    """A name without case, punctuation and version notes; one that is nothing else keeps its notes."""
    return F.coalesce(F.nullif(_bare(F.regexp_replace(c, _VERSION, "")), F.lit("")), _bare(c))
