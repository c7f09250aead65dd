"""Trips of trucks against SQL, with rows of one truck spread over many blocks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from haulstream.operators.ingest import accepted_trucks
from haulstream.operators.spells import truck_trips
from haulstream.sources.feeds import read_truck_feed
from haulstream.sql import TRUCK_TRIPS_SQL

from compare import assert_same, duck_connection


@pytest.mark.parametrize("block_rows", [1, 7, 100_000])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_trips_do_not_depend_on_blocks(spark, request, tables, block_rows):
    folder = request.getfixturevalue(tables)
    trips = truck_trips(accepted_trucks(read_truck_feed(spark, folder)), block_rows=block_rows)
    expected = duck_connection(folder).execute(TRUCK_TRIPS_SQL).df()
    # Sums of distances depend on their order in the last digits.
    expected["distance_km"] = expected["distance_km"].round(5)
    assert_same(trips.withColumn("distance_km", F.round("distance_km", 5)), expected)
