"""Test rolling-window operators against a brute-force search over each flight."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from rotorwake.operators import surroundings
from tests.building import group_samples_by_flight, make_df
from tests.comparing import assert_same_rows, get_physical_plan

WINDOW_RADIUS_MS = 20


@pytest.fixture(scope="module")
def rows():
    """Generate 1 kHz sample bursts with gaps near the window radius, both from time 0 and across a block boundary."""
    rng, rows = random.Random(17), []
    for flight_id, starts_ms, count in (
        ("rig", (0, 59_000), 400),
        ("short", (3,), 30),
        ("single", (0,), 1),
    ):
        for ms in starts_ms:
            for _ in range(count):
                height = float(rng.randrange(50))
                readings = {
                    "height_cm": height,
                    "temp_c": rng.choice([height, None, None]),
                }
                rows += [
                    {
                        "flight_id": flight_id,
                        "elapsed_s": ms / 1000,
                        "ms": ms,
                        **readings,
                    }
                ] * rng.choice([1, 2])
                ms += rng.choice(
                    [1] * 12
                    + [
                        3,
                        WINDOW_RADIUS_MS - 1,
                        WINDOW_RADIUS_MS,
                        WINDOW_RADIUS_MS + 1,
                        2 * WINDOW_RADIUS_MS + 1,
                    ]
                )
    return rows


@pytest.fixture
def samples(spark, rows, any_layout):
    return surroundings.samples_with_margin(
        make_df(spark, rows), WINDOW_RADIUS_MS, "height_cm", "temp_c"
    )


def assert_window_results(result_df, columns, rows, reference_fn):
    """Compare `columns` with `reference_fn`, called with each sample and all samples within its window radius."""
    expected = [
        (
            flight_id,
            current["ms"],
            *reference_fn(
                current,
                [
                    other
                    for other in flight
                    if abs(other["ms"] - current["ms"]) <= WINDOW_RADIUS_MS
                ],
            ),
        )
        for flight_id, flight in group_samples_by_flight(rows)
        for current in flight
    ]
    assert_same_rows(
        surroundings.drop_margin(result_df).select("flight_id", "ms", *columns),
        expected,
    )


def test_rolling_max_ignores_nulls(samples, rows):
    def compute_max(_, window_rows):
        return [
            max(
                (
                    other["temp_c"]
                    for other in window_rows
                    if other["temp_c"] is not None
                ),
                default=None,
            )
        ]

    assert_window_results(
        surroundings.rolling_max(samples, "temp_c", WINDOW_RADIUS_MS, "peak"),
        ["peak"],
        rows,
        compute_max,
    )


def test_filter_near_marked_adds_no_sort(samples, rows):
    expected = [
        (flight_id, current["ms"])
        for flight_id, flight in group_samples_by_flight(rows)
        for current in flight
        if any(
            other["height_cm"] == 7
            and abs(other["ms"] - current["ms"]) <= WINDOW_RADIUS_MS
            for other in flight
        )
    ]
    result_df = surroundings.filter_near_marked(
        samples, F.col("height_cm") == 7, WINDOW_RADIUS_MS
    ).rows
    assert expected and get_physical_plan(result_df).count(
        "Sort "
    ) == get_physical_plan(samples.rows).count("Sort ")
    assert_same_rows(
        surroundings.drop_margin(result_df).select("flight_id", "ms"), expected
    )


def test_rolling_median_adds_no_shuffle(samples, rows):
    def compute_median_and_count(_, window_rows):
        return statistics.median(other["height_cm"] for other in window_rows), len(
            window_rows
        )

    result_df = surroundings.rolling_median(samples, "height_cm", WINDOW_RADIUS_MS)
    assert get_physical_plan(result_df).count("Exchange") == get_physical_plan(
        samples.rows
    ).count("Exchange")
    assert_window_results(
        result_df, ["median", "count"], rows, compute_median_and_count
    )


def test_lookahead_and_lag_within_window(samples, rows):
    def get_neighbour_values(current, window_rows):
        following = [
            other["temp_c"] for other in window_rows if other["ms"] >= current["ms"] + 5
        ]
        preceding = [
            other["height_cm"] for other in window_rows if other["ms"] < current["ms"]
        ]
        return following[0] if following else None, (
            preceding[-2] if len(preceding) > 1 else None
        )

    result_df = surroundings.first_between(
        samples, "temp_c", 5, WINDOW_RADIUS_MS, "later"
    )
    result_df = result_df.withColumn(
        "earlier", surroundings.shift_within(samples, "height_cm", -2, WINDOW_RADIUS_MS)
    )
    assert_window_results(result_df, ["later", "earlier"], rows, get_neighbour_values)
