"""Test that every query succeeds on empty input tables."""

import pytest

from rotorwake.plans.catalogue import get_named_queries

# Queries whose row count is independent of the input: a single row, or one per sensor, pair or percentile.
FIXED_ROW_COUNTS = {
    "flight_log_summary": 1,
    "recorded_polls_to_summary": 1,
    "stream_running_summary": 1,
    "sigma_clipped_summary": 4,
    "approx_sensor_quantiles": 17 * 7,
    "sensor_correlations": 136,
}


@pytest.mark.parametrize("name", get_named_queries())
def test_query_on_empty_tables(spark, empty_data, name):
    assert len(
        get_named_queries()[name](spark, empty_data).collect()
    ) == FIXED_ROW_COUNTS.get(name, 0)
