"""Spread-out numbering equals a plain per-group row number, also for a hot group."""

import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from spinlog.operators.charts import number_in_order, song_order


def test_hot_group_spans_tasks_and_numbers_match(spark):
    rnd = random.Random(7)
    rows = [("hot", f"a{rnd.randrange(50)}", f"s{i}", rnd.randrange(20)) for i in range(6000)]
    rows += [(f"st{g}", f"a{i}", f"s{i}", rnd.randrange(5)) for g in range(5) for i in range(30)]
    # Odd rows: NULL names and equal counts, which the name order must settle.
    rows += [("hot", None, "x", 3), ("hot", "a1", None, 3), ("st1", None, None, 0)]
    df = spark.createDataFrame(rows, "station string, artist string, song string, play_count long")
    prev = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = number_in_order(df, ["station"], song_order())
        tasks = (df.repartitionByRange(F.col("station"), *song_order())
                 .where(F.col("station") == "hot").select(F.spark_partition_id()).distinct().count())
        assert tasks >= 2
        w = Window.partitionBy("station").orderBy(*song_order())
        want = df.withColumn("rank", F.row_number().over(w).cast("long"))
        a = Counter(tuple(r) for r in got.select(*want.columns).collect())
        b = Counter(tuple(r) for r in want.collect())
        assert a == b
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", prev)
