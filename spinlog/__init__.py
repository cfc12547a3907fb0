"""spinlog: radio airplay analytics on Spark.

Station feeds land as raw responses, are stored as one JSON document per
station and day, flattened into a de-duplicated play log, counted per period,
ranked into charts, matched to a track catalogue and published as playlists.

Layout:
    sources/    table readers, landed-file scans and the versioned stores
    functions/  column expressions (text cleaning, clocks, day keys, hashes)
    operators/  DataFrame -> DataFrame building blocks
    plans/      whole jobs over a folder of tables, one per named query
    streaming/  Structured Streaming jobs over the landing area
"""

__version__ = "0.1.0"
