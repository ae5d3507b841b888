"""Test that sketch-based estimates stay within their stated error bounds."""

import random
from datetime import timedelta

import numpy as np
import pytest

from rotorwake.operators.events import decode_events
from rotorwake.operators.topic_audits import estimate_active_drones
from rotorwake.plans import flights, topic
from rotorwake.plans.data_folder import archive, messages
from rotorwake.schemas import MEASURES, RANGE_SENSORS, SENSORS, SENTINELS
from tests.building import BASE_EPOCH_S, make_df, epoch_to_datetime

DATA_FIXTURES = ["sample_data", "awkward_data"]


def get_valid_values(column, has_sentinels):
    values = column.to_numpy()
    return values[np.isfinite(values) & ~(np.isin(values, SENTINELS) & has_sentinels)]


def assert_quantile(estimate, values, quantile, rank_error):
    assert estimate in values
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


@pytest.mark.parametrize("data", DATA_FIXTURES)
def test_sensor_quantiles(spark, request, data):
    data_dir = request.getfixturevalue(data)
    readings = archive(spark, data_dir).toArrow()
    estimates = flights.approx_sensor_quantiles(spark, data_dir).collect()
    assert (
        len(estimates)
        == len({(row.sensor, row.pct) for row in estimates})
        == 7 * len(SENSORS)
    )
    for sensor, pct, valid_count, estimate in estimates:
        values = get_valid_values(readings[sensor], sensor in RANGE_SENSORS)
        assert valid_count == len(values)
        assert_quantile(estimate, values, pct / 100, 0.001)


@pytest.mark.parametrize("data", DATA_FIXTURES)
def test_hourly_percentiles(spark, request, data):
    data_dir = request.getfixturevalue(data)
    events = decode_events(messages(spark, data_dir)).toArrow().to_pandas()
    groups = {
        (hour, measure): values
        for hour, group in events.groupby(events.event_time.dt.floor("h"))
        for measure in MEASURES
        if len(values := get_valid_values(group[measure], measure == "height"))
    }
    percentiles = topic.approx_hourly_percentiles(spark, data_dir).toArrow().to_pandas()
    assert sorted(zip(percentiles.hour_start, percentiles.measure)) == sorted(groups)
    for row in percentiles.itertuples():
        values = groups[row.hour_start, row.measure]
        assert row.value_count == len(values) and row.p05 <= row.p50 <= row.p95
        for estimate, quantile in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            assert_quantile(estimate, values, quantile, 0.01)


def test_active_drone_estimates_for_large_fleet(spark):
    rng = random.Random(3)
    fleet_size_by_day = {0: 1, 1: 30_000, 2: 500, 7: 8_000, 8: 3, 9: 40, 30: 2}
    keys_by_time = {
        epoch_to_datetime(BASE_EPOCH_S + 86_400 * day): [
            "",
            *(f"unit-{rng.randrange(size)}" for _ in range(size)),
        ]
        for day, size in fleet_size_by_day.items()
    }
    events = [
        {"event_time": ts, "msg_key": key}
        for ts, keys in keys_by_time.items()
        for key in keys
    ]
    estimates_df = estimate_active_drones(
        make_df(spark, events, "event_time TIMESTAMP, msg_key STRING")
    )
    estimates_by_day = {row.utc_day: row for row in estimates_df.collect()}
    assert set(estimates_by_day) == {ts.date() for ts in keys_by_time}
    for ts, keys in keys_by_time.items():
        weekly_keys = {
            key
            for other_ts in keys_by_time
            if timedelta(0) <= ts - other_ts < timedelta(days=7)
            for key in keys_by_time[other_ts]
        }
        assert estimates_by_day[ts.date()].event_count == len(keys)
        assert estimates_by_day[ts.date()].drones_day == pytest.approx(
            len(set(keys)), rel=0.05
        )
        assert estimates_by_day[ts.date()].drones_week == pytest.approx(
            len(weekly_keys), rel=0.05
        )
