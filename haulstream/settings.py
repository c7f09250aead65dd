"""Settings of the fleet job and their defaults."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class JobSettings:
    # Length of the tumbling arrival-time window that bounds the join.
    window_ms: int = 20_000
    # Number of joined rows in each sliding statistics frame.
    frame_size: int = 10
    # Field separator of the wire format.
    sep: str = "|"
    # Event type that is not a violation; compared exactly.
    normal: str = "Normal"
    # Record type tags of the two inputs and of the joined records.
    truck_tag: str = "EnrichedTruckData"
    traffic_tag: str = "TrafficData"
    # Topic names of the input and output topics.
    truck_topic: str = "trucking_data_truck_enriched"
    traffic_topic: str = "trucking_data_traffic"
    joined_topic: str = "trucking_data_joined"
    stats_topic: str = "trucking_data_driverstats"
    # Partitions of the two topics. A streaming window stays open until so many have been heard of.
    truck_partitions: int = 1
    traffic_partitions: int = 1
    # Buckets a hot (window, route) group of the join is spread over; collapsed
    # readings are copied to each bucket.
    join_salt_buckets: int = 4


DEFAULT = JobSettings()
