"""Physical plans: no Python UDF, no pair-forming joins, narrow scans, few exchanges."""

from __future__ import annotations

import re

import pytest

from haulstream import jobs
from haulstream.operators.joins import JOINED_TASK_ROWS, nearest_traffic_join
from haulstream.operators.windows import TASK_ROWS, task_count

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

PLANNED = {
    "nearest_traffic_join": jobs.nearest_traffic_join_job,
    "nearest_traffic_join_pooled": jobs.nearest_traffic_join_pooled_job,
    "nearest_reading_any_window": jobs.nearest_reading_any_window,
    "asof_traffic_join": jobs.asof_traffic_join,
    "event_time_window_join": jobs.event_time_window_join,
    "trucks_with_traffic": jobs.trucks_with_traffic_job,
    "driver_stats": jobs.driver_stats_job,
    "producer_retry_report": jobs.producer_retry_report,
    "route_load_skew": jobs.route_load_skew,
    "feed_line_rejects": jobs.feed_line_rejects,
}


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", sorted(PLANNED))
def test_no_python_and_no_pairs(spark, sf0001, capsys, name):
    text = plan_text(PLANNED[name](spark, sf0001), capsys)
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_nearest_join_moves_trucks_once(spark, sf0001, capsys):
    text = plan_text(jobs.nearest_traffic_join_job(spark, sf0001), capsys)
    # Operator headers of the formatted plan look like "(12) Exchange".
    exchanges = re.findall(r"^\(\d+\) Exchange", text, flags=re.M)
    # One exchange for the truck rows (with the readings), two for the collapsed readings.
    assert len(exchanges) <= 3
    scans = re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)
    assert len(scans) == 2


def test_reports_read_only_needed_columns(spark, sf0001, capsys):
    text = plan_text(jobs.offset_gap_report(spark, sf0001), capsys)
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert schemas and all(s == "struct<topic_partition:int,record_offset:bigint>" for s in schemas)
    text = plan_text(jobs.drop_file_relanding_report(spark, sf0001), capsys)
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert schemas and all("data" not in s for s in schemas)


@pytest.mark.parametrize("job", [jobs.sliding_driver_stats_job, jobs.sliding_driver_stats_pooled])
def test_frames_are_not_shuffled(spark, sf0001, capsys, job):
    # A row is in ten frames, so moving rows by frame would move ten times as many.
    assert "hashpartitioning(trigger_n" not in plan_text(job(spark, sf0001), capsys)


def test_nearest_join_keeps_no_groups_in_memory(spark, sf0001, capsys):
    # Copies and repeated times are found in sorted rows; whole rows as keys of an aggregation would be spilled.
    assert "Aggregate" not in plan_text(jobs.nearest_traffic_join_job(spark, sf0001), capsys)


def test_many_rows_get_more_tasks(spark):
    assert task_count(spark) == task_count(spark, TASK_ROWS) == 8
    assert task_count(spark, 20 * TASK_ROWS + 1) == 21


def test_join_of_many_rows_has_tasks_by_their_number(spark, sf0001, capsys):
    trucks, traffic = jobs._trucks(spark, sf0001), jobs._traffic(spark, sf0001)
    text = plan_text(nearest_traffic_join(trucks, traffic, truck_count=20 * JOINED_TASK_ROWS), capsys)
    assert re.search(r"hashpartitioning\(win#.*, 40\), REPARTITION_BY_NUM", text)
