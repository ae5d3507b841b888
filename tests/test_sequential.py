"""Test the algorithms that have no reference SQL against plain Python implementations over whole flights."""

import math
import random
import statistics

import numpy as np
import pyarrow.parquet as pq
import pytest

from rotorwake.operators.cadence import schedule_resets
from rotorwake.operators.simplification import simplify_paths
from rotorwake.operators.smoothing import smooth_height
from rotorwake.operators.statistics import CLIPPED_SENSORS, sigma_clipped_summary
from rotorwake.plans.data_folder import ARCHIVE, table_path
from rotorwake.schemas import POSITION_COLUMNS, SENTINELS
from tests.building import (
    make_edge_case_samples,
    group_samples_by_flight,
    make_df,
    is_finite,
)
from tests.comparing import assert_same_rows

ROUNDING_TOLERANCE = 1.1e-6


def make_drifting_flight():
    """Generate a two-hour random-walk flight whose sampling delays accumulate, partly offset by early samples."""
    rng = random.Random(7)
    ms = 0
    position = np.zeros(3)
    for _ in range(15_000):
        ms += 500 + rng.choice([1, 1, 2, 3, 0, 0, -4, 9])
        position += [rng.randint(-6, 6) for _ in POSITION_COLUMNS]
        height = rng.gauss(80, 9) if rng.random() < 0.01 else None
        coordinates = dict(zip(POSITION_COLUMNS, position.tolist()))
        yield {
            "flight_id": "rig",
            "elapsed_s": ms / 1000,
            "height_cm": height,
            **coordinates,
        }


@pytest.fixture(scope="module", params=["sample", "awkward", "drifting"])
def rows(request, sample_data):
    if request.param == "sample":
        return pq.read_table(table_path(sample_data, ARCHIVE)).to_pylist()
    return (
        make_edge_case_samples()
        if request.param == "awkward"
        else list(make_drifting_flight())
    )


def ms_of(sample):
    return round(sample["elapsed_s"] * 1000)


def expected_resets(rows):
    for flight_id, samples in group_samples_by_flight(rows):
        due_ms, reset_count = ms_of(samples[0]), 0
        for ms in map(ms_of, samples):
            if ms - due_ms > 50:
                reset_count += 1
                yield flight_id, reset_count, ms / 1000, due_ms / 1000, (
                    ms - due_ms
                ) / 1000
                due_ms = ms
            due_ms += 500


def test_schedule_resets(spark, rows, any_layout):
    assert_same_rows(schedule_resets(make_df(spark, rows)), list(expected_resets(rows)))


def expected_smoothing(rows):
    for flight_id, samples in group_samples_by_flight(rows):
        x = p = None
        for previous, sample in zip([None, *samples], samples):
            height = sample["height_cm"]
            if p is not None:
                p += 100 * (ms_of(sample) - ms_of(previous)) / 1000
            if is_finite(height) and height not in SENTINELS:
                x, p = (
                    (height, 25.0)
                    if p is None
                    else (x + p / (p + 25) * (height - x), 25 * p / (p + 25))
                )
            yield flight_id, sample["elapsed_s"], x, p


def test_smooth_height(spark, rows, any_layout):
    assert_same_rows(
        smooth_height(make_df(spark, rows)),
        list(expected_smoothing(rows)),
        ROUNDING_TOLERANCE,
    )


def distance_from_segment(point, start, end):
    length_sq = math.dist(start, end) ** 2
    projection = (
        sum((p - s) * (e - s) for p, s, e in zip(point, start, end)) / length_sq
        if length_sq
        else 0
    )
    return round(
        math.dist(
            point,
            [s + min(max(projection, 0), 1) * (e - s) for s, e in zip(start, end)],
        ),
        6,
    )


def douglas_peucker(points):
    retained_indices = {0, len(points) - 1}
    segments = [(0, len(points) - 1)]
    while segments:
        first, last = segments.pop()
        distances = [
            distance_from_segment(point, points[first], points[last])
            for point in points[first : last + 1]
        ]
        if max(distances) > 10:
            farthest = first + distances.index(max(distances))
            retained_indices.add(farthest)
            segments += [(first, farthest), (farthest, last)]
    return retained_indices


def expected_paths(rows):
    for flight_id, samples in group_samples_by_flight(
        row for row in rows if all(is_finite(row[axis]) for axis in POSITION_COLUMNS)
    ):
        subpaths = [[samples[0]]]
        for previous, sample in zip(samples, samples[1:]):
            if ms_of(sample) - ms_of(previous) > 5000:
                subpaths.append([])
            subpaths[-1].append(sample)
        for subpath_no, subpath in enumerate(subpaths, 1):
            points = [[sample[axis] for axis in POSITION_COLUMNS] for sample in subpath]
            for index in douglas_peucker(points):
                yield flight_id, subpath[index]["elapsed_s"], subpath_no, *points[index]


def test_simplify_paths(spark, rows):
    assert_same_rows(simplify_paths(make_df(spark, rows)), list(expected_paths(rows)))


def test_simplify_paths_matches_reference_above_task_row_limit(spark, limit_task_rows):
    def make_flight(flight_id, position_fn):
        return [
            {
                "flight_id": flight_id,
                "elapsed_s": n / 2,
                **dict(zip(POSITION_COLUMNS, position_fn(n))),
            }
            for n in range(4000)
        ]

    rows = [
        *make_drifting_flight(),
        *make_flight("straight", lambda n: (float(n), 2.0 * n, n % 3.0)),
        *make_flight(
            "out and back, with ties",
            lambda n: (float(min(n, 3999 - n, 900)), 0.0, 0.0),
        ),
        *make_flight("short", lambda n: (n * n % 47.0, 0.0, 0.0))[:50],
    ]
    rows += make_edge_case_samples(lengths=[5000])
    limit_task_rows(3000)
    assert_same_rows(simplify_paths(make_df(spark, rows)), list(expected_paths(rows)))


def expected_clipping(rows):
    samples = [
        sample for _, flight in group_samples_by_flight(rows) for sample in flight
    ]
    for sensor in CLIPPED_SENSORS:
        retained = readings = [
            sample[sensor] for sample in samples if is_finite(sample.get(sensor))
        ]
        passes = 0
        while len(retained) > 1:
            mean, sd = statistics.fmean(retained), statistics.stdev(retained)
            inliers = [
                value for value in retained if abs(value - mean) <= 3 * sd or not sd
            ]
            if len(inliers) == len(retained):
                break
            retained, passes = inliers, passes + 1
        mean, sd = statistics.fmean(retained) if retained else None, (
            statistics.stdev(retained) if len(retained) > 1 else None
        )
        yield sensor, len(readings), len(retained), passes, mean, sd, min(
            retained, default=None
        ), max(retained, default=None)


@pytest.fixture(params=[None, 2], ids=["in a task", "by aggregations"])
def any_histogram_size(request, limit_task_rows, monkeypatch):
    if request.param:
        limit_task_rows(request.param)
        monkeypatch.setattr("rotorwake.operators.statistics._VALUES_PER_ROW", 1)


def test_sigma_clipping(spark, rows, any_histogram_size):
    assert_same_rows(
        sigma_clipped_summary(make_df(spark, rows)), list(expected_clipping(rows))
    )


def test_sigma_clipping_preserves_precision_with_extreme_values(
    spark, any_histogram_size
):
    rows = [
        {
            "flight_id": "f",
            "elapsed_s": float(n),
            "height_cm": 0.1,
            "speed_cms": n % 7 / 10,
            "accel_z": 1e9 + n % 5,
        }
        for n in range(200)
    ]
    rows.append({"flight_id": "g", "elapsed_s": 0.0, "speed_cms": 1e30, "temp_c": 30.0})
    assert_same_rows(
        sigma_clipped_summary(make_df(spark, rows)), list(expected_clipping(rows))
    )
