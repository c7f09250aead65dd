"""Every job with a SQL statement of its result matches DuckDB at sf0.01."""

from __future__ import annotations

import pytest

from haulstream import jobs
from haulstream.sql import oracle_queries

from compare import assert_same, duck_connection

JOBS = {
    "truck_feed_ingest": jobs.truck_feed_ingest,
    "traffic_feed_ingest": jobs.traffic_feed_ingest,
    "feed_line_rejects": jobs.feed_line_rejects,
    "tag_feed_records": jobs.tag_feed_records,
    "union_tagged_streams": jobs.union_tagged_streams,
    "split_drops_by_type": jobs.split_drops_by_type,
    "flag_violations": jobs.flag_violations,
    "tumbling_window_assign": jobs.tumbling_window_assign,
    "trucks_with_traffic": jobs.trucks_with_traffic_job,
    "trucks_without_traffic": jobs.trucks_without_traffic_job,
    "nearest_traffic_join": jobs.nearest_traffic_join_job,
    "nearest_traffic_join_pooled": jobs.nearest_traffic_join_pooled_job,
    "event_time_window_join": jobs.event_time_window_join,
    "nearest_reading_any_window": jobs.nearest_reading_any_window,
    "asof_traffic_join": jobs.asof_traffic_join,
    "join_mode_divergence": jobs.join_mode_divergence,
    "driver_stats": jobs.driver_stats_job,
    "driver_route_stats": jobs.driver_route_stats,
    "driver_window_stats": jobs.driver_window_stats,
    "driver_hourly_stats": jobs.driver_hourly_stats,
    "sliding_count_frames": jobs.sliding_count_frames_job,
    "sliding_driver_stats": jobs.sliding_driver_stats_job,
    "per_driver_rolling_stats": jobs.per_driver_rolling_stats_job,
    "match_rate_by_route": jobs.match_rate_by_route,
    "driver_daily_summary": jobs.driver_daily_summary,
    "route_congestion_windows": jobs.route_congestion_windows,
    "weather_exposure_by_route": jobs.weather_exposure_by_route,
    "violation_rate_by_weather": jobs.violation_rate_by_weather,
    "congestion_band_profile": jobs.congestion_band_profile,
    "top_violating_drivers_daily": jobs.top_violating_drivers_daily,
    "congested_speeding_events": jobs.congested_speeding_events,
    "driver_name_variants": jobs.driver_name_variants,
    "route_name_variants": jobs.route_name_variants,
    "truck_driver_handovers": jobs.truck_driver_handovers,
    "arrival_lag_report": jobs.arrival_lag_report,
    "late_record_report": jobs.late_record_report,
    "replayed_record_report": jobs.replayed_record_report,
    "producer_retry_report": jobs.producer_retry_report,
    "offset_gap_report": jobs.offset_gap_report,
    "drop_file_relanding_report": jobs.drop_file_relanding_report,
    "route_load_skew": jobs.route_load_skew,
    "feed_daily_quality": jobs.feed_daily_quality,
    "latest_truck_position": jobs.latest_truck_position,
    "joined_table_upsert": jobs.joined_table_upsert,
    "packet_drop_ingest": jobs.packet_drop_ingest,
    "route_window_cogroup": jobs.route_window_cogroup,
    "sliding_driver_stats_pooled": jobs.sliding_driver_stats_pooled,
    "driver_stats_upsert": jobs.driver_stats_upsert,
    "joined_lines_export": jobs.joined_lines_export,
    "driver_stats_lines_export": jobs.driver_stats_lines_export,
    "fleet_join_and_stats_batch": jobs.fleet_join_and_stats_batch,
    "packet_drop_join": jobs.packet_drop_join,
    "stream_packet_drop_ingest": jobs.stream_packet_drop_ingest,
    "joined_rejects_summary": jobs.joined_rejects_summary,
    "driver_expected_violations": jobs.driver_expected_violations,
    "route_congestion_episodes": jobs.route_congestion_episodes,
}

SQL = oracle_queries()


@pytest.mark.parametrize("name", sorted(n for n in SQL if n in JOBS))
def test_matches_sql(spark, sf001, name):
    result = JOBS[name](spark, sf001)
    expected = duck_connection(sf001).execute(SQL[name]).df()
    assert_same(result, expected)


@pytest.mark.parametrize("name", sorted(n for n in SQL if n in JOBS))
def test_matches_sql_on_odd_rows(spark, odd, name):
    """The same on the copy of the tables with nulls, repeated rows and repeated keys."""
    result = JOBS[name](spark, odd)
    expected = duck_connection(odd).execute(SQL[name]).df()
    assert_same(result, expected)
