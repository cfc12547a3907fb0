"""JSON shapes of the stored day documents and the landed feed bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict JSON: single-quoted strings are not JSON.
JSON_OPTIONS = {"allowSingleQuotes": "false"}

# Stored document of a clock station.
CLOCK_DOC = ("struct<data:struct<songs:array<struct<"
             "artist_name:string,song_name:string,last_played:bigint>>>>")
# Stored document of a range station, and the landed range response.  Feeds send
# ``id`` both as a number and as a string, so it keeps the type it has in the text.
RANGE_DOC = "struct<events:array<struct<id:variant,artist:string,title:string>>>"
# The object inside a landed clock feed's callback wrapper.
CLOCK_FEED = "struct<songs:array<struct<artist:string,song:string,date:string>>>"

SONG_STRUCT = "struct<artist_name:string,song_name:string,last_played:bigint>"


def once(value: Column) -> Column:
    """The value as it is, computed a single time.

    Spark moves filters below the columns that they test, so a parsed text would be
    parsed again for every filter on it.  It doesn't move them below a generator.
    """
    return F.explode(F.array(value))


def parse(c: Column, schema: str) -> Column:
    """The one JSON object that a text holds; NULL if anything follows it.

    Spark's reader stops after the first value.  So the text is read as the first of
    two elements of an array, the second holding a hash of the text: whatever follows
    the text's own object either adds an element or ends the array before the hash.
    """
    seal = F.xxhash64(c)
    sealed = F.concat(F.lit("["), c, F.lit(',{"_seal":'), seal.cast("string"), F.lit("}]"))
    whole = F.from_json(sealed, f"array<struct<_seal:bigint,{schema.removeprefix('struct<')}>", JSON_OPTIONS)
    # As an array's only element, the parsed text is looked at twice but parsed once.
    unbroken = F.filter(F.array(whole), lambda w: (F.size(w) == 2) & (F.get(w, F.lit(1))["_seal"] == seal))
    return F.get(F.get(unbroken, F.lit(0)), F.lit(0))


def clock_songs(data: Column) -> Column:
    """Array of song structs of a stored clock document (NULL if unusable)."""
    return parse(data, CLOCK_DOC).getField("data").getField("songs")


def range_events(body: Column) -> Column:
    """Array of event structs of a range document (NULL if unusable)."""
    return parse(body, RANGE_DOC).getField("events")


def whole_number(value: Column) -> Column:
    """A JSON integer, or a string of digits, as BIGINT; anything else (or overflow) is NULL."""
    kind, text = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
    return F.when((kind == "BIGINT") | ((kind == "STRING") & text.rlike(r"^[0-9]+\z")), text.try_cast("long"))


def clock_document(songs: Column) -> Column:
    """Render a songs array as the stored clock document JSON text."""
    return F.to_json(F.struct(F.struct(songs.alias("songs")).alias("data")),
                     {"ignoreNullFields": "false"})
