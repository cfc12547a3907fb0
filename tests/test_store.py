"""The snapshot store and versioned tables."""

import datetime
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from spinlog.sources.store import SnapshotStore, VersionedTable

D = datetime.date


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_upsert_replaces_only_batch_keys(spark):
    snaps = spark.createDataFrame(
        [("a", D(2018, 1, 1), '{"x": 1}'), ("b", D(2018, 1, 1), None), ("a", D(2018, 1, 2), "{}"),
         ("a", D(2018, 1, 2), "{}")],  # a repeated copy of one key
        "station string, day date, data string")
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.seed(snaps)
    store.seed(snaps.where(F.lit(False)))  # a second seed leaves the store alone
    batch = spark.createDataFrame(
        [("a", D(2018, 1, 1), '{"y": 2}', "f1", 10), ("c", D(2018, 1, 3), "[]", "f2", 11)],
        "station string, day date, data string, source_fetch_id string, source_fetched_at long")
    store.upsert(batch)
    store.upsert(batch)
    assert rows(store.read()) == Counter([
        ("a", D(2018, 1, 1), '{"y": 2}'), ("b", D(2018, 1, 1), None), ("a", D(2018, 1, 2), "{}"),
        ("c", D(2018, 1, 3), "[]")])
    applied = {(r.station, r.day): r.source_fetch_id for r in store.read_full().collect()}
    assert applied[("a", D(2018, 1, 1))] == "f1" and applied[("b", D(2018, 1, 1))] is None


def test_versioned_table_reads_newest_complete_version(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="versions-"))
    assert table.read() is None
    v0 = table.save(spark.range(3))
    v1 = table.save(spark.range(5))
    assert (v0, v1) == (0, 1)
    assert table.read().count() == 5
    assert table.read(0).count() == 3


def test_an_upsert_leaves_other_documents_files_untouched(spark):
    def files():
        return {os.path.join(f, n): os.stat(os.path.join(f, n)).st_mtime_ns for f, _, names in os.walk(store.root) for n in names if n.endswith(".parquet")}

    store, day = SnapshotStore(spark, tempfile.mkdtemp(prefix="store-")), D(2018, 1, 1)
    make = lambda *docs: spark.createDataFrame([(s, day, d) for s, d in docs], "station string, day date, data string")
    store.seed(make(("a", "1"), ("b", "1"), ("0102", "1")))
    store.upsert(make(("a", "2"), ("b", "2")))
    before = files()
    store.upsert(make(("a", "3")))
    changed = {f for f in before.keys() ^ files().keys()} | {f for f, at in files().items() if before.get(f, at) != at}
    assert changed and all("/station=a/day=2018-01-01/" in f for f in changed)
    assert rows(store.read()) == Counter([("a", day, "3"), ("b", day, "2"), ("0102", day, "1")])
