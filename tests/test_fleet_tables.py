"""Scheduled runs, publishing with retries, repaired rejects and silence alerts, on invented feeds."""

from __future__ import annotations

import datetime as dt
from haulstream.schemas import FEED_SCHEMA
from haulstream.sources.feeds import stream_feed_files
from haulstream.streaming.fleet_stream import StreamPaths
from haulstream.streaming.runs import finish
from haulstream.streaming.silence import end_silence_watch, silences, start_silence_watch
from haulstream.workspace import work_dir
from made_up import T0


def rows_of(table):
    return sorted(map(tuple, table.collect()))


def test_silent_trucks_are_reported_once_and_before_they_return(spark):
    # Made-up trucks: 1 sends every half hour, 2 pauses twice, 3 stops for good.
    minutes = {1: range(0, 600, 30), 2: [0, 10, 200, 210, 500, 590], 3: [5, 50]}
    base = work_dir(spark, "test_silence")
    paths = StreamPaths(checkpoint=f"{base}/chk", output=f"{base}/out")
    rows = [(truck % 2, truck * 1000 + at, T0 + dt.timedelta(minutes=at), None, f"1|{truck}|{at}|n|4|r|1.5|2.5|60|Normal|0|0|0")
            for truck, times in minutes.items() for at in times]
    start = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)

    def seen():
        return [(r["truck_id"], (r["silent_from"] - start) // 60_000, r["resumed_at"] and (r["resumed_at"] - start) // 60_000, r["driver_id"])
                for r in silences(spark, paths).orderBy("truck_id", "silent_from").collect()]

    for low, high in ((0, 150), (150, 400), (400, 600)):
        part = [r for r in rows if low <= (r[2] - T0).total_seconds() / 60 < high]
        spark.createDataFrame(part + part[:2], FEED_SCHEMA).write.mode("append").parquet(f"{base}/in")
        finish(start_silence_watch(stream_feed_files(spark, f"{base}/in"), paths))
        if high == 400:
            assert (3, 50, None, 50) in seen() and (2, 10, 200, 10) in seen()
    end_silence_watch(spark, paths)
    assert seen() == [(2, 10, 200, 10), (2, 210, 500, 210), (2, 500, 590, 500), (3, 50, None, 50)]
