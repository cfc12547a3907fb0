"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlog.session import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has ``a`` and ``b``; direction, repeats and loops don't matter.
    Returns ``id`` and ``component``, for ids with a link to another one.  Each
    round ties every id's neighbours to the smallest of them, first the larger
    neighbours and then the smaller, so that chains shrink to stars in few rounds.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = materialize(edges), None
    while True:
        # Larger neighbours of each id are tied to its smallest neighbour or to itself.
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, F.col("a") == F.col("k")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Then each id and its smaller neighbours are tied to the smallest of these.
        least = large.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), "m")
        small = (large.join(least, F.col("a") == F.col("k")).select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select(F.col("k").alias("a"), F.col("m").alias("b"))))
        edges = materialize(small.where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
