"""Tests that compare models with brute-force references or check their accuracy on held-out flights."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rotorwake.models.anomalies import anomaly_scores
from rotorwake.models.fitting import is_held_out
from rotorwake.models.flight_state import learn_flight_state
from rotorwake.models.flight_styles import flight_styles, similar_flights
from rotorwake.models.manoeuvres import discover_manoeuvres
from rotorwake.models.regressions import learn_battery_forecast, learn_missing_height
from rotorwake.operators.neighbours import find_nearest_neighbours
from rotorwake.plans import data_folder
from rotorwake.schemas import (
    ACCELERATION_COLUMNS,
    FLIGHT_STATES,
    FLYING,
    READY,
    SENTINELS,
)
from tests.building import (
    make_edge_case_samples,
    group_samples_by_flight,
    make_df,
    is_finite,
)
from tests.comparing import assert_same_rows, collect_rows

SAMPLE_KEY = ["flight_id", "elapsed_s"]
ANGLES = ["angle_roll_deg", "angle_pitch_deg", "angle_yaw_deg"]


@pytest.fixture(scope="module")
def archive(spark, sample_data):
    return data_folder.archive(spark, sample_data)


@pytest.fixture(scope="module")
def awkward(spark):
    return make_df(spark, make_edge_case_samples())


def to_pandas(df):
    return df.toArrow().to_pandas()


def get_clean_samples(archive):
    return (
        to_pandas(archive)
        .drop_duplicates(SAMPLE_KEY)
        .replace([np.inf, -np.inf], np.nan)
    )


def test_flight_state_model_is_accurate_without_label_leakage(archive):
    result = learn_flight_state(archive)
    predictions = to_pandas(result)
    assert (
        len(predictions) == len(get_clean_samples(archive))
        and predictions.predicted_state.isin(FLIGHT_STATES).all()
    )
    holdout = predictions[predictions.held_out].dropna()
    is_correct = holdout.known_state == holdout.predicted_state
    assert (
        is_correct.mean() >= 0.93
        and is_correct.groupby(holdout.known_state).mean().mean() >= 0.75
    )

    relabelled = archive.withColumn(
        "state", F.when(is_held_out(), READY).otherwise(F.col("state"))
    )
    assert_same_rows(
        learn_flight_state(relabelled).drop("known_state"),
        collect_rows(result.drop("known_state")),
    )


def test_height_imputation_is_accurate_without_range_sensor_leakage(archive):
    result = learn_missing_height(archive)
    labelled = to_pandas(result).dropna(subset="known_height_cm")
    holdout = labelled[labelled.held_out]
    training_mean = labelled[~labelled.held_out].known_height_cm.mean()
    mae = (holdout.known_height_cm - holdout.predicted_height_cm).abs().mean()
    assert mae <= (holdout.known_height_cm - training_mean).abs().mean() / 4

    overrides = {
        "height_cm": F.when(~is_held_out(), F.col("height_cm")),
        "bottom_range_cm": F.lit(1.0),
    }
    perturbed_result = learn_missing_height(archive.withColumns(overrides))
    assert_same_rows(
        perturbed_result.drop("known_height_cm"),
        collect_rows(result.drop("known_height_cm")),
    )


def test_battery_forecast_halves_persistence_baseline_error(archive):
    forecast = to_pandas(learn_battery_forecast(archive))
    holdout = forecast[forecast.held_out].dropna()
    mae = (holdout.battery_later - holdout.predicted_battery).abs().mean()
    assert mae <= (holdout.battery_later - holdout.battery_percent).abs().mean() / 2


def expected_battery_later(rows):
    valid_rows = (
        row
        for row in rows
        if row["state"] == FLYING and is_finite(row["battery_percent"])
    )
    for flight_id, samples in group_samples_by_flight(
        row for row in valid_rows if row["battery_percent"] > 0
    ):
        for sample in samples:
            horizon_samples = (
                other
                for other in samples
                if 30 <= round(other["elapsed_s"] - sample["elapsed_s"], 3) <= 31
            )
            targets = [other["battery_percent"] for other in horizon_samples]
            yield flight_id, sample["elapsed_s"], (
                targets[0]
                if targets and targets[0] <= sample["battery_percent"]
                else None
            )


def test_battery_targets_span_block_boundaries(spark, any_layout):
    rows = make_edge_case_samples() + [
        {
            "flight_id": "rig",
            "elapsed_s": n * 700 / 1000,
            "state": FLYING,
            "battery_percent": 100.0 - n % 700 // 7,
        }
        for n in range(2000)
        if n % 50 > 2
    ]
    forecast = learn_battery_forecast(make_df(spark, rows))
    assert_same_rows(
        forecast.select(*SAMPLE_KEY, "battery_later"),
        list(expected_battery_later(rows)),
    )
    assert to_pandas(forecast).predicted_battery.between(0, 100).all()


def test_samples_with_missing_readings_get_predictions(awkward):
    samples = get_clean_samples(awkward)
    states = to_pandas(learn_flight_state(awkward))
    heights = to_pandas(learn_missing_height(awkward))
    assert (
        len(states) == len(samples) and states.predicted_state.isin(FLIGHT_STATES).all()
    )
    assert (
        len(heights) == samples.rel_z.count()
        and np.isfinite(heights.predicted_height_cm).all()
    )


@pytest.mark.parametrize(
    "learn", [learn_flight_state, learn_missing_height, learn_battery_forecast]
)
@pytest.mark.parametrize(
    ("flight_id", "predicts"), [("flight_5", False), ("flight_1", True)]
)
def test_predictions_require_at_least_one_training_example(
    spark, learn, flight_id, predicts
):
    base_row = {
        "flight_id": flight_id,
        "state": FLYING,
        "battery_percent": 9.0,
        "rel_z": 5.0,
    }
    rows = [
        {**base_row, "elapsed_s": 0.0, "height_cm": 6.0},
        {**base_row, "elapsed_s": 30.0},
    ]
    assert [row[-1] is not None for row in learn(make_df(spark, rows)).collect()] == [
        predicts,
        predicts,
    ]


def standardise_features(archive):
    samples = get_clean_samples(archive).dropna(
        subset=["height_cm", "speed_cms", *ANGLES]
    )
    samples = samples[
        (samples.state == FLYING) & ~samples.height_cm.isin(SENTINELS)
    ].assign(
        speed=lambda rows: np.log1p(rows.speed_cms.abs()),
        tilt=lambda rows: rows[ANGLES[:2]].abs().sum(axis=1),
    )
    flights = samples.groupby("flight_id")
    features = flights.agg(
        {"height_cm": "mean", "speed": "mean", "tilt": "mean", "angle_yaw_deg": "std"}
    )
    features = features[flights.size() >= 10]
    return (features - features.mean()) / features.std(ddof=0)


def expected_neighbours(points: pd.DataFrame, k: int):
    for name, point in points.iterrows():
        distances = np.sqrt(((points.drop(name) - point) ** 2).sum(axis=1))
        for rank, (distance, neighbour) in enumerate(
            sorted(zip(distances, distances.index))[:k], 1
        ):
            yield name, rank, neighbour, distance


@pytest.mark.parametrize("cell_capacity", [2048, 20])
def test_similar_flights_match_brute_force_nearest_neighbours(archive, cell_capacity):
    expected = list(expected_neighbours(standardise_features(archive), 5))
    assert_same_rows(similar_flights(archive, cell_capacity=cell_capacity), expected)


@pytest.mark.parametrize("count", [900, 4, 1])
def test_nearest_neighbours_with_duplicates_ties_and_outliers(
    spark, limit_task_rows, count
):
    limit_task_rows(40)
    rng = random.Random(9)
    point_factories = [
        lambda: (1.0, 1.0, 0.0),
        lambda: (float(rng.randrange(3)), float(rng.randrange(9)), 0.0),
        lambda: (rng.gauss(0, 1) ** 5, rng.gauss(0, 1), 0.0),
    ]
    points = pd.DataFrame(
        [point_factories[n % 3]() for n in range(count)],
        [f"p{n}" for n in range(count)],
        list("xyz"),
    )
    records = points.reset_index(names="name").to_dict("records")
    points_df = make_df(spark, records, "name STRING, x DOUBLE, y DOUBLE, z DOUBLE")
    neighbours = find_nearest_neighbours(points_df, "name", list("xyz"), 5, capacity=16)
    assert_same_rows(neighbours, list(expected_neighbours(points, 5)))


def test_flight_style_clusters_are_compact_and_converged(archive):
    points = standardise_features(archive)
    styles = to_pandas(flight_styles(archive)).set_index("flight_id").style_id
    assert sorted(styles.index) == list(points.index) and set(styles) == {0, 1, 2, 3}
    labels = styles[points.index].to_numpy()
    squared_distances = (
        (points.to_numpy()[:, None] - points.groupby(labels).mean().to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.6 * (points.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize(
    ("heights", "styles"),
    [
        ([50.0] * 40 + [51.0, 52.0, 900.0], 4),
        ([50.0, 60.0], 2),
        ([50.0], 1),
        ([50.0, 1e308], 1),
    ],
)
def test_no_style_cluster_is_empty_given_enough_distinct_flights(
    spark, heights, styles
):
    level_flight = {"state": FLYING, "speed_cms": 1.0, **dict.fromkeys(ANGLES, 0.0)}
    rows = [
        {
            "flight_id": f"f{flight_no}",
            "elapsed_s": float(n),
            "height_cm": height,
            **level_flight,
        }
        for flight_no, height in enumerate(heights)
        for n in range(10)
    ]
    assert to_pandas(flight_styles(make_df(spark, rows))).style_id.nunique() == styles


def expected_scores(archive):
    feature_columns = [*ANGLES[:2], *ACCELERATION_COLUMNS]
    for state, samples in (
        get_clean_samples(archive).dropna(subset=feature_columns).groupby("state")
    ):
        scores = [None] * len(samples)
        if len(samples) >= 30:
            deviations = (
                samples[feature_columns] - samples[feature_columns].mean()
            ).to_numpy()
            weighted = np.linalg.solve(
                np.cov(deviations.T) + 0.01 * np.eye(5), deviations.T
            ).T
            scores = (deviations * weighted).sum(axis=1).tolist()
        for flight_id, elapsed_s, score in zip(
            samples.flight_id, samples.elapsed_s, scores
        ):
            yield flight_id, elapsed_s, state, score, score is not None and score > 25


def test_anomaly_scores(spark, archive):
    zero_readings = dict.fromkeys([*ANGLES, *ACCELERATION_COLUMNS], 0.0)
    rare_state_rows = [
        {
            "flight_id": str(size),
            "elapsed_s": float(n),
            "state": f"of {size}",
            **zero_readings,
        }
        for size in (29, 30)
        for n in range(size)
    ]
    archive = archive.unionByName(
        make_df(spark, make_edge_case_samples() + rare_state_rows)
    )
    assert_same_rows(anomaly_scores(archive), list(expected_scores(archive)))


def test_synthetic_manoeuvres_are_detected_and_labelled(spark, any_layout):
    rng, rows = random.Random(11), []
    manoeuvres = {
        "hover": (0, 0, 2),
        "climb": (12, 0, 2),
        "spin": (0, 45, 2),
        "dash": (0, 0, 110),
        "descent": (-12, 0, 2),
    }
    for flight_no in range(6):
        height, yaw = 50.0, 0.0
        for n in range(20 * len(manoeuvres)):
            height_delta, yaw_delta, speed = list(manoeuvres.values())[n // 20]
            height = height + height_delta + rng.gauss(0, 0.3)
            yaw = (yaw + yaw_delta + 180) % 360 - 180
            readings = {
                "height_cm": height,
                "angle_yaw_deg": yaw,
                "speed_cms": speed + rng.random(),
            }
            rows.append(
                {
                    "flight_id": f"f{flight_no}",
                    "elapsed_s": 574 + n / 2,
                    "state": FLYING,
                    **readings,
                }
            )
    rows[30]["height_cm"], rows[70]["speed_cms"], rows[50]["angle_yaw_deg"] = (
        999.9,
        9e4,
        None,
    )
    detected = discover_manoeuvres(
        make_df(spark, rows + rows[:9]), kinds=len(manoeuvres)
    )
    expected = [
        (f"f{flight_no}", index + 1, name, 574.0 + 10 * index, 583.5 + 10 * index, 20)
        for flight_no in range(6)
        for index, name in enumerate(manoeuvres)
    ]
    assert_same_rows(
        detected.select(
            "flight_id", "occurrence_no", "manoeuvre", "start_s", "end_s", "samples"
        ),
        expected,
    )
