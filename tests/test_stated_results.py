"""Test each query against its reference SQL, executed in DuckDB."""

import re

import pytest

from rotorwake.plans.catalogue import get_named_queries, load_reference_sql
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows, run_sql

REFERENCE_QUERIES = load_reference_sql()

# These queries depend on row order within a key, so they are also tested with skewed keys split into blocks.
ORDERED_RESULTS = (
    "battery_drain_rates",
    "cadence_report",
    "chart_line_segments",
    "clock_drift_audit",
    "elapsed_time_profile",
    "event_lateness_profile",
    "export_json_lines",
    "flight_kinematics",
    "flight_path_distance",
    "flight_phases",
    "hardest_landings",
    "height_spikes",
    "landing_triggers",
    "mask_sentinels",
    "obstacle_approaches",
    "publish_live_events",
    "record_flight_logs",
    "record_logs_with_auto_stop",
    "replay_delivery_audit",
    "resample_flights",
    "save_topic_as_captures",
    "sensor_health_by_day",
    "stream_landing_alerts",
    "stream_low_battery_alerts",
    "stream_publish_events",
    "stream_record_logs",
    "stuck_sensor_runs",
    "truncate_after_landing",
    "window_coverage_gaps",
)


def assert_matches_reference(spark, data_dir, query_name):
    expected = run_sql(REFERENCE_QUERIES[query_name], data_dir)
    result_df = get_named_queries()[query_name](spark, data_dir)
    assert result_df.columns == expected.column_names
    assert expected.num_rows > 0
    assert not re.search(
        "BatchEvalPython|CartesianProduct|NestedLoopJoin", get_physical_plan(result_df)
    )
    assert_same_rows(result_df, collect_rows(expected))


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_query_matches_reference_sql(spark, request, data, name):
    assert_matches_reference(spark, request.getfixturevalue(data), name)


@pytest.mark.parametrize("name", ORDERED_RESULTS)
@pytest.mark.parametrize("limit", [280, 7], ids=["blocks by time", "blocks by count"])
def test_splitting_skewed_keys_preserves_results(
    spark, awkward_data, limit_task_rows, limit, name
):
    limit_task_rows(limit)
    assert_matches_reference(spark, awkward_data, name)
