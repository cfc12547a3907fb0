"""Backfill catch-up writes only days served by landed responses, from the first mark on."""

import datetime
import os
import tempfile
from spinlog.plans import ingest
from spinlog.sources.tables import LANDING, SNAPSHOTS, STATIONS, table_path


def test_rounds_of_a_station_do_not_depend_on_others(spark, tmp_path):
    # Made-up responses: the long station is served one more day by each round, the short one stops early.
    day = lambda n: datetime.date(2018, 1, n)
    start = lambda n: 1514764800 + (n - 1) * 86400
    body = '{"events":[{"id":1,"artist":"a","title":"b"}]}'

    def run(stations):
        folder = str(tmp_path / "-".join(stations))
        rows = [(s, "range", f"{s}{n}", start(n) + 5, start(n), start(n + 1), body) for s in stations for n in (range(3, 7) if s == "long" else [3])]
        tables = {"landing": (rows, LANDING), "snapshots": ([(s, day(2), "{}") for s in stations], SNAPSHOTS),
                  "stations": ([(s, "range", s, None) for s in stations], STATIONS)}
        for name, (data, schema) in tables.items():
            spark.createDataFrame(data, schema).write.parquet(table_path(folder, name))
        return {(r.station, r.day): (r.fetch_id, r.rounds) for r in ingest.backfill_catchup(spark, folder, as_of=start(7)).collect()}

    both = run(["long", "short"])
    assert both[("short", day(3))] == ("short3", 2) and both[("long", day(6))] == ("long6", 2) and both[("long", day(4))] == ("long4", 1)
    assert both == run(["long"]) | run(["short"])
