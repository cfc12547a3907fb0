"""Stores written by the jobs: the day-snapshot store and versioned tables.

The snapshot store keeps what was upserted partitioned by station and day; an
upsert replaces exactly the documents it brings (see ``SnapshotStore``).

Tables that are replaced whole (the name cache, playlist contents, the
playlist directory) are written as numbered versions, ``<root>/v=<n>``.
Readers take the highest version whose ``_SUCCESS`` marker exists, so they see
either the old or the new table, never a half-written one.  One writer at a
time is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spinlog.session import materialize

STORE_SCHEMA = T.StructType([
    T.StructField("data", T.StringType()),
    T.StructField("source_fetch_id", T.StringType()),
    T.StructField("source_fetched_at", T.LongType()),
    T.StructField("station", T.StringType()),
    T.StructField("day", T.DateType()),
])
STORE_COLUMNS = [f.name for f in STORE_SCHEMA]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (replacing one that exists)."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write completed."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                try:
                    out.append(int(name[2:]))
                except ValueError:
                    continue
    return sorted(out)


def keys_of(documents: DataFrame) -> DataFrame:
    """The station and day of each document, as a table of their own.

    Spark judges by the size of a table whether a join can send it to the other
    side's rows.  Next to their documents keys look large, and all documents of
    the store would be shuffled and sorted to meet them.
    """
    return materialize(documents.select("station", "day"))


class VersionedTable:
    """A table replaced whole on each save; readers see the newest complete version."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def latest_version(self) -> int | None:
        versions = committed_versions(self.spark, self.root)
        return versions[-1] if versions else None

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.latest_version() if version is None else version
        if v is None:
            return None
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(f"{self.root}/v={v}")

    def save(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number."""
        current = self.latest_version()
        v = 0 if current is None else current + 1
        self.save_as(df, v)
        return v

    def save_as(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as the given version, replacing an unfinished or earlier write of it."""
        df.write.mode("overwrite").parquet(f"{self.root}/v={version}")

    def seed(self, df: DataFrame) -> None:
        """Save ``df`` as the first version when the table has none yet."""
        if self.latest_version() is None:
            self.save(df)


class SnapshotStore:
    """The snapshot store: one document per station and day.

    ``days`` holds every document that was upserted, each as a partition of its
    own, so an upsert swaps in the partitions of its batch and reads nothing of the
    store.  ``history`` holds the documents of the table that the store was created
    from, partitioned by station only: years of history in a file per day would be
    slow to list.  A document in ``days`` stands in for the one in ``history``.
    Repeating an interrupted upsert writes the same documents again.
    """

    MARKER = "_STORE_CREATED"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.history, self.days = f"{self.root}/history", f"{self.root}/days"

    def exists(self) -> bool:
        """Whether the store was created; a marker is written once seeding completed."""
        return path_exists(self.spark, f"{self.root}/{self.MARKER}")

    def read_full(self) -> DataFrame:
        history = self.spark.read.schema(STORE_SCHEMA).parquet(self.history)
        if not path_exists(self.spark, self.days):
            return history
        days = self.spark.read.schema(STORE_SCHEMA).parquet(self.days)
        # The keys come from the names of the partitions; no document is read for them.
        return history.join(keys_of(days), ["station", "day"], "left_anti").unionByName(days)

    def read(self) -> DataFrame:
        """The store in the snapshots table shape (station, day, data)."""
        return self.read_full().select("station", "day", "data")

    def seed(self, snapshots: DataFrame) -> None:
        """Create the store from a snapshots table unless it already exists.

        Repeated rows of one key are copies, so one is kept per (station, day).
        """
        if self.exists():
            return
        # Ranges of keys bring copies together and keep a station in few files, all with one shuffle.
        rows = snapshots.select("station", "day", "data").repartitionByRange("station", "day").dropDuplicates(["station", "day"])
        rows = rows.withColumns({"source_fetch_id": F.lit(None).cast("string"), "source_fetched_at": F.lit(None).cast("long")})
        (rows.select(*STORE_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("station").parquet(self.history))
        touch(self.spark, f"{self.root}/{self.MARKER}")

    def upsert(self, batch: DataFrame) -> None:
        """Replace the (station, day) documents in ``batch``; leave every other one as it is.

        ``batch`` has station, day, data and optionally source_fetch_id and
        source_fetched_at, at most one row per (station, day).  It mustn't be
        computed from the store itself.
        """
        given = set(batch.columns)
        rows = batch.withColumns({c.name: F.lit(None).cast(c.dataType) for c in STORE_SCHEMA if c.name not in given})
        (rows.select(*STORE_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("station", "day").parquet(self.days))
