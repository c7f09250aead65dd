"""Invented feeds for tests."""

from __future__ import annotations

import datetime as dt
import random

from haulstream.schemas import FEED_SCHEMA

T0 = dt.datetime(2026, 3, 2, 7, 30, 0)


def made_up_feeds(spark, n_trucks=600, n_readings=200, seed=3):
    """Invented truck and traffic records over ten minutes on three routes, with replayed copies."""
    rnd = random.Random(seed)
    trucks, traffic = [], []
    for i in range(n_trucks):
        arrival = T0 + dt.timedelta(milliseconds=rnd.randrange(600_000))
        event = int(arrival.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) - rnd.randrange(3000)
        route = rnd.choice([1, 1, 1, 2, 3])
        line = f"{event}|{i % 7}|{100 + i % 5}|driver {i % 5}|{route}|r{route}|40.5|-90.25|{rnd.randrange(40, 110)}|" \
               f"{rnd.choice(['Normal', 'Normal', 'Speeding'])}|{i % 2}|0|1"
        trucks.append((i % 3, i, arrival, None, line))
    for j in range(n_readings):
        arrival = T0 + dt.timedelta(milliseconds=rnd.randrange(600_000))
        event = int(arrival.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) - rnd.randrange(3000)
        traffic.append((j % 2, j, arrival, None, f"{event}|{rnd.choice([1, 2, 3])}|{rnd.randrange(101)}"))
    trucks += trucks[:40]          # a consumer replaying a run of offsets
    traffic += traffic[:15]
    return (spark.createDataFrame(trucks, FEED_SCHEMA), spark.createDataFrame(traffic, FEED_SCHEMA))
