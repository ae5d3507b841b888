"""Test queries against hand-computed results on small synthetic datasets with boundary values."""

import json
import math
from datetime import date

from rotorwake.plans import charts, flights, polls, streams, topic
from rotorwake.schemas import FLYING, LANDING, READY
from tests.building import (
    BASE_EPOCH_S,
    epoch_to_datetime,
    message,
    epoch_to_micros,
    make_poll,
)
from tests.comparing import assert_same_rows

HEIGHT_LABEL = {"metric": "avg_height", "axis_label": "cm", "chart_title": "Height"}


def make_flight(flight_id, elapsed_s, **columns):
    """Build one sample per elapsed time, plus a duplicate of the first. Each column is a list or a constant."""
    column_values = {
        name: value if isinstance(value, list) else [value] * len(elapsed_s)
        for name, value in columns.items()
    }
    rows = [
        {
            "flight_id": flight_id,
            "elapsed_s": seconds,
            **{name: values[i] for name, values in column_values.items()},
        }
        for i, seconds in enumerate(elapsed_s)
    ]
    return [*rows, rows[0]]


def make_event(offset, event_time_s, key="d1", delay=0, **readings):
    return message(
        offset,
        {"timestamp": BASE_EPOCH_S + event_time_s, **readings},
        key,
        BASE_EPOCH_S + event_time_s + delay,
    )


def offset_to_micros(offset_s):
    return epoch_to_micros(BASE_EPOCH_S + offset_s)


def make_window_file(name, heights_by_second):
    records = "".join(
        f"{epoch_to_datetime(BASE_EPOCH_S + second).isoformat()},{height_cm}\n"
        for second, height_cm in heights_by_second.items()
    )
    return {"file_path": f"site/{name}", "body": f"start_time,avg_height\n{records}"}


def make_summary_samples():
    readings = {
        "height_cm": [-100, 40, 90, math.nan],
        "speed_cms": [3, -1, 4, 9],
        "angle_yaw_deg": [10, 20, 60, 0],
    }
    return [
        *make_flight("a", [0, 1, 2, 3], **readings),
        *make_flight("b", [0], height_cm=5),
    ]


def test_flight_summary_by_flight(spark, data_with):
    result = flights.flight_summary_by_flight(
        spark, data_with(flight_samples=make_summary_samples())
    )
    assert_same_rows(
        result,
        [
            ("a", 4, 3, 10.0, -100.0, 90.0, 2.0, -1.0, 4.0, 700.0),
            ("b", 1, 0, *[None] * 7),
        ],
    )


def test_stream_running_summary_counts_duplicate_rows(spark, data_with):
    result = streams.stream_running_summary(
        spark, data_with(flight_samples=make_summary_samples())
    )
    assert_same_rows(result, [(7, 4, -17.5, -100.0, 90.0, 2.25, -1.0, 4.0, 1700 / 3)])


def test_cadence_report(spark, data_with):
    rows = [*make_flight("a", [1, 1.55, 2.101, 2.5, 5]), *make_flight("b", [7])]
    result = flights.cadence_report(spark, data_with(flight_samples=rows))
    assert_same_rows(
        result,
        [
            ("a", 5, 4.0, 1.0, 0.5505, 2.5, 2, 2.051),
            ("b", 1, 0.0, None, None, None, 0, 0.0),
        ],
    )


def test_daily_masked_summary(spark, data_with):
    timestamps = ["2024-11-02T23:00:00-04:00"] * 3 + ["torn"]
    readings = {
        "height_cm": [999.9, -100, 0.1, 7],
        "speed_cms": [1, 2, 6, 7],
        "angle_yaw_deg": [0, 3, 6, 7],
    }
    rows = make_flight("a", range(4), ts_iso=timestamps, **readings)
    result = flights.daily_masked_summary(spark, data_with(flight_samples=rows))
    day = date(2024, 11, 2)
    raw = (1, 3, 300.0, -100.0, 999.9, 3.0, 1.0, 6.0, 9.0)
    masked = (1, 1, 0.1, 0.1, 0.1, 6.0, 6.0, 6.0, None)
    assert_same_rows(result, [(day, "raw", *raw), (day, "masked", *masked)])


def test_elapsed_time_profile(spark, data_with):
    rows = make_flight(
        "a", [0, 9.999, 10], height_cm=[10, 30, 999.9], battery_percent=[0, 90, 80]
    )
    rows += make_flight("b", [5], height_cm=50, battery_percent=60)
    result = flights.elapsed_time_profile(spark, data_with(flight_samples=rows))
    assert_same_rows(
        result, [(0, 2, 35.0, math.sqrt(450), 75.0), (10, 1, None, None, 80.0)]
    )


def test_speed_consistency_audit(spark, data_with):
    speeds = [5.0019, 5.0021, -1, math.inf, 3]
    rows = make_flight(
        "a", range(5), flow_vx_cms=3, flow_vy_cms=[4, 4, 4, 4, None], speed_cms=speeds
    )
    assert_same_rows(
        flights.speed_consistency_audit(spark, data_with(flight_samples=rows)),
        [("a", 5, 1, 2, 1, 6.0)],
    )


def test_clock_drift_audit(spark, data_with):
    timestamps = [
        "2024-11-03T01:59:59-04:00",
        "2024-11-03T01:00:02-05:00",
        None,
        "2024-11-03T01:00:06-05:00",
    ]
    result = flights.clock_drift_audit(
        spark,
        data_with(flight_samples=make_flight("a", [0, 1, 2, 2.999], ts_iso=timestamps)),
    )
    assert_same_rows(
        result,
        [
            (
                "a",
                1,
                epoch_to_micros(1730613599),
                epoch_to_micros(1730613606),
                4.001,
                1,
                2,
            )
        ],
    )


def test_sensor_health_by_day(spark, data_with):
    late_evening_ts = "2024-11-02T23:00:00-04:00"
    rows = make_flight(
        "a",
        range(4),
        ts_iso=late_evening_ts,
        height_cm=[3, 8, -100, math.nan],
        temp_c=-100,
    )
    rows += [
        *make_flight("b", [0], ts_iso=late_evening_ts, height_cm=999.9),
        *make_flight("c", [0], height_cm=1),
    ]
    result = flights.sensor_health_by_day(spark, data_with(flight_samples=rows))
    day = date(2024, 11, 3)
    expected = [
        (day, "height_cm", 1, 2, 2, 3.0, 8.0, 1),
        (day, "temp_c", 1, 0, 4, -100.0, -100.0, 1),
    ]
    expected += [
        (None, "height_cm", 0, 0, 1, 1.0, 1.0, 0),
        (None, "temp_c", 1, 0, 0, None, None, 1),
    ]
    assert_same_rows(result.filter("sensor IN ('height_cm', 'temp_c')"), expected)


def test_stuck_sensor_runs(spark, data_with):
    readings = {"rel_z": 0, "accel_z": [1] + [98] * 10, "height_cm": 999.9}
    rows = make_flight(
        "a", [*range(9), 500, 501], state=[FLYING] * 10 + [LANDING], **readings
    )
    result = flights.stuck_sensor_runs(spark, data_with(flight_samples=rows))
    assert_same_rows(result, [("a", "rel_z", 0.0, 500.0, 10, 0.0)])


def test_height_spikes(spark, data_with):
    rows = make_flight("spike", [0, 1, 2.5, 4, 5], height_cm=[10, 10, 40.001, 10, 10])
    rows += make_flight("too low", [0, 1, 2.5, 4, 5], height_cm=[10, 10, 40, 10, 10])
    rows += make_flight(
        "too few", [0, 1, 2.5, 4, 5.001], height_cm=[10, 10, 90, 10, 10]
    )
    assert_same_rows(
        flights.height_spikes(spark, data_with(flight_samples=rows)),
        [("spike", 2.5, 40.001, 10.0, 5)],
    )


def test_flight_phases(spark, data_with):
    rows = make_flight(
        "a",
        range(5),
        state=["0", FLYING, None, FLYING, READY],
        height_cm=[-100, 20, 99, 30, 0],
    )
    expected = [
        ("a", 1, "0", FLYING, 0.0, 1.0, 1, None),
        ("a", 2, FLYING, READY, 1.0, 4.0, 2, 30.0),
    ]
    result = flights.flight_phases(spark, data_with(flight_samples=rows))
    assert_same_rows(result, [*expected, ("a", 3, READY, None, 4.0, 4.0, 1, 0.0)])


def test_battery_drain_rates(spark, data_with):
    rows = make_flight(
        "a",
        [0, 30, 60, 61, 91, 151.001],
        state=FLYING,
        battery_percent=[50, 0, 44, 54, 63, 60],
    )
    expected = [
        ("a", 1, 2, 0.0, 60.0, 50.0, 44.0, 6.0),
        ("a", 2, 2, 61.0, 91.0, 54.0, 63.0, -18.0),
    ]
    result = flights.battery_drain_rates(spark, data_with(flight_samples=rows))
    assert_same_rows(
        result, [*expected, ("a", 3, 1, 151.001, 151.001, 60.0, 60.0, None)]
    )


def test_obstacle_approaches(spark, data_with):
    rows = make_flight(
        "a", range(8), front_range_cm=[30, 29.9, -100, 12, 49.9, 12, 50, 5]
    )
    result = flights.obstacle_approaches(spark, data_with(flight_samples=rows))
    assert_same_rows(
        result, [("a", 1.0, 6.0, 4, 12.0, 3.0), ("a", 7.0, None, 1, 5.0, 7.0)]
    )


def test_hardest_landings(spark, data_with):
    zero_xy_accel = {"accel_x": 0, "accel_y": 0}
    rows = make_flight(
        "hard",
        [0.999, 1, 2],
        state=[LANDING, None, READY],
        accel_z=[900, 300, 98],
        **zero_xy_accel,
    )
    for flight_number in range(100, 200):
        rows += make_flight(
            f"soft {flight_number}",
            [0, 1],
            state=[LANDING, READY],
            accel_z=98,
            **zero_xy_accel,
        )
    expected = [
        (1, "hard", 2.0, 300.0),
        *((rank, f"soft {98 + rank}", 1.0, 98.0) for rank in range(2, 101)),
    ]
    assert_same_rows(
        flights.hardest_landings(spark, data_with(flight_samples=rows)), expected
    )


def test_flight_kinematics(spark, data_with):
    rows = make_flight(
        "a",
        [0, 0.5, 2, 3],
        height_cm=[10, 999.9, 40, 30],
        angle_yaw_deg=[170, -170, None, 10],
    )
    expected = [
        (0.0, None, None, 170.0),
        (0.5, None, 40.0, 190.0),
        (2.0, 15.0, None, None),
        (3.0, -10.0, -72.0, 10.0),
    ]
    assert_same_rows(
        flights.flight_kinematics(spark, data_with(flight_samples=rows)).drop(
            "flight_id"
        ),
        expected,
    )


def test_resample_flights(spark, data_with):
    rows = make_flight(
        "a",
        [0.25, 1, 5.25, 10.251],
        height_cm=[0, -100, 20, 0],
        battery_percent=[0, 80, 0, 0],
    )
    expected_heights = [
        ("a", "height_cm", step / 2, 2.0 * step - 1, True) for step in range(1, 11)
    ]
    result = flights.resample_flights(spark, data_with(flight_samples=rows))
    assert_same_rows(
        result, [*expected_heights, ("a", "battery_percent", 1.0, 80.0, False)]
    )


def test_flight_path_distance(spark, data_with):
    rows = make_flight(
        "a",
        [0, 1, 5, 10.001],
        rel_x=[0, None, 3, 0],
        rel_y=[0, 9, 4, 0],
        rel_z=[0, 9, 12, 2],
    )
    result = flights.flight_path_distance(spark, data_with(flight_samples=rows))
    assert_same_rows(result, [("a", 3, 1, 13.0, 2.0, 13.0)])


def test_sensor_correlations(spark, data_with):
    rows = make_flight(
        "a", range(4), height_cm=[1, 2, 3, 999.9], rel_z=[1, 3, 2, 7], temp_c=30
    )
    result = flights.sensor_correlations(spark, data_with(flight_samples=rows)).filter(
        "pair_count > 0"
    )
    zero_variance_pairs = [
        ("height_cm", "temp_c", 3, None),
        ("rel_z", "temp_c", 4, None),
    ]
    assert_same_rows(result, [("height_cm", "rel_z", 3, 0.5), *zero_variance_pairs])


def test_window_rollups(spark, data_with):
    messages = [
        make_event(0, 0, height=1),
        make_event(1, 9, height=2),
        make_event(2, 39.5, height=9),
        make_event(3, 40),
    ]
    result = topic.window_rollups(spark, data_with(topic_messages=messages))
    expected = [
        (60, offset_to_micros(-20), 4.0, 3, 2),
        (60, offset_to_micros(40), None, 1, 1),
        (3_600, offset_to_micros(-2_000), 4.0, 4, 3),
    ]
    columns = ("width_s", "start_time", "avg_height", "event_count", "active_windows")
    assert_same_rows(
        result.select(*columns),
        [*expected, (86_400, offset_to_micros(-12_800), 4.0, 4, 3)],
    )


def test_topic_partition_audit(spark, data_with):
    messages = [make_event(60, 0), make_event(64, 1), make_event(200, 2)]
    messages += [message(61, None, None), message(62, b"{", stored_s=BASE_EPOCH_S + 5)]
    result = topic.topic_partition_audit(spark, data_with(topic_messages=messages))
    assert_same_rows(result, [(0, 5, 3, 1, 76, 60, 200, 2, 136, offset_to_micros(5))])


def test_event_lateness_profile(spark, data_with):
    messages = [
        make_event(0, 100, None),
        make_event(1, 90, delay=10),
        make_event(2, 39.5, delay=600.5),
        make_event(3, 4000, delay=-3600),
    ]
    result = topic.event_lateness_profile(spark, data_with(topic_messages=messages))
    keyed_counts = {
        1: (2, 2, 1),
        10: (1, 1, 1),
        60: (1, 1, 1),
        600: (1, 0, 1),
        3_600: (0, 0, 0),
        86_400: (0, 0, 0),
    }
    expected = [
        ("keyed", allowed_lateness_s, 3, *counts)
        for allowed_lateness_s, counts in keyed_counts.items()
    ]
    assert_same_rows(
        result,
        [
            *expected,
            *(
                ("keyless", allowed_lateness_s, 1, 0, 0, 0)
                for allowed_lateness_s in keyed_counts
            ),
        ],
    )


def test_replay_delivery_audit(spark, data_with):
    base_ts = epoch_to_datetime(BASE_EPOCH_S).isoformat()
    rows = make_flight(
        "all",
        [0, 1, 2],
        ts_iso=[base_ts, base_ts, "torn"],
        height_cm=1,
        angle_yaw_deg=math.nan,
    )
    rows += [
        *make_flight("some", [0, 1], ts_iso=base_ts, height_cm=[1, 2]),
        *make_flight("none", [4], ts_iso=base_ts, height_cm=2),
    ]
    messages = [
        make_event(0, 0, None, height=1),
        make_event(1, 0, None, height=1),
        make_event(2, 0, height=2),
    ]
    result = topic.replay_delivery_audit(
        spark, data_with(flight_samples=rows, topic_messages=messages)
    )
    expected = [
        ("all", 2, 2, None, "complete"),
        ("some", 2, 1, 1.0, "partial"),
        ("none", 1, 0, 4.0, "none"),
    ]
    assert_same_rows(result, expected)


def test_replay_delivery_audit_counts_duplicate_readings(
    spark, data_with, limit_task_rows
):
    base_ts = epoch_to_datetime(BASE_EPOCH_S).isoformat()
    elapsed_s = [0, 1, 2, 3, 4, 598, 599, 600, 601, 602, 603, 604]
    heights = [0.0, -0.0, 0.0, 2, 2, 0.0, 0.0, -0.0, 0.0, 0.0, 0.0, 2]
    rows = make_flight(
        "frozen",
        elapsed_s,
        ts_iso=[*[base_ts] * 9, None, None, base_ts],
        height_cm=heights,
    )
    data = data_with(
        flight_samples=rows, topic_messages=[make_event(0, 0, None, height=0)]
    )
    for limit in (100, 8, 2):
        limit_task_rows(limit)
        assert_same_rows(
            topic.replay_delivery_audit(spark, data),
            [("frozen", 10, 7, 3.0, "partial")],
        )


def test_window_coverage_gaps(spark, data_with):
    files = [
        make_window_file("part-0.csv", {0: 1, 10: "", 31: 1}),
        make_window_file("part-1.csv", {10: 2, 51: 1, 61: 1}),
    ]
    result = charts.window_coverage_gaps(spark, data_with(window_files=files))
    assert_same_rows(
        result,
        [
            ("site", offset_to_micros(20), offset_to_micros(31), 2, 2),
            ("site", offset_to_micros(41), offset_to_micros(51), 1, 1),
        ],
    )


def test_series_downsample(spark, data_with):
    files = [
        make_window_file("part-0.csv", {0: 5, 10: 9, 20: 9, 30: 5, 1590: 7, 1600: 1})
    ]
    files += [make_window_file("part-1.csv", {20: 99})]
    result = charts.series_downsample(
        spark, data_with(window_files=files, metric_labels=[HEIGHT_LABEL])
    )
    expected = [
        (offset_to_micros(0), 5.0, True, False, True, False),
        (offset_to_micros(10), 9.0, False, False, False, True),
    ]
    expected += [
        (offset_to_micros(1590), 7.0, False, True, False, False),
        (offset_to_micros(1600), 1.0, True, True, True, True),
    ]
    assert_same_rows(result.drop("folder", "metric"), expected)


def test_chart_line_segments(spark, data_with):
    files = [
        make_window_file(
            "part-0.csv",
            {0: "", 10: 1, 500: 999.9, 510: "nan", 520: "", 530: 2, 540: ""},
        )
    ]
    result = charts.chart_line_segments(
        spark, data_with(window_files=files, metric_labels=[HEIGHT_LABEL])
    )
    assert_same_rows(
        result.drop("folder", "metric"),
        [
            (1, offset_to_micros(10), offset_to_micros(500), 2, 1),
            (2, offset_to_micros(530), offset_to_micros(530), 1, 2),
        ],
    )


def test_window_file_listing(spark, data_with):
    files = [
        make_window_file("part-0.csv", {0: 1, 10: ""}),
        make_window_file("part-1.csv", {}),
        make_window_file("copy.csv", {0: 1}),
    ]
    result = charts.window_file_listing(spark, data_with(window_files=files))
    assert_same_rows(result, [("site", "part-0.csv", 2), ("site", "part-1.csv", 0)])


def test_stream_latest_status(spark, data_with):
    messages = [
        make_event(0, 5, battery=70),
        make_event(1, 9, height=1),
        make_event(2, 9, height=2),
    ]
    messages += [make_event(3, 1, delay=60, battery=90), make_event(4, 99, None)]
    result = streams.stream_latest_status(spark, data_with(topic_messages=messages))
    assert_same_rows(
        result,
        [
            (
                "d1",
                offset_to_micros(9),
                2.0,
                None,
                None,
                None,
                70.0,
                offset_to_micros(5),
                4,
            )
        ],
    )


def test_stream_low_battery_alerts(spark, data_with):
    messages = [
        make_event(n, n, battery=level)
        for n, level in enumerate([0, 20.1, 20, 49.9, 10, 50, 19])
    ]
    result = streams.stream_low_battery_alerts(
        spark, data_with(topic_messages=messages)
    )
    assert_same_rows(
        result,
        [
            ("d1", 1, 0, 2, offset_to_micros(2), 20.0),
            ("d1", 2, 0, 6, offset_to_micros(6), 19.0),
        ],
    )


def test_stream_publish_events(spark, data_with):
    poll_intervals_s = {1: 0.25, 2: 1.0}
    rows = [
        make_poll(1000 * run_id + n, n * poll_intervals_s[run_id], run_id, angle_y=n)
        for run_id in poll_intervals_s
        for n in range(250)
    ]
    published = streams.stream_publish_events(
        spark, data_with(sensor_polls=rows)
    ).collect()
    pitches = sorted(
        (run_id, json.loads(payload)["pitch"]) for run_id, payload in published
    )
    assert pitches == [*((1, n) for n in range(240)), *((2, n) for n in range(120))]


def test_live_polls_to_series(spark, data_with):
    rows = [
        make_poll(1, 0, height=1),
        make_poll(2, 9.5, height=-100),
        make_poll(3, 3, 2, height=3),
        make_poll(4, 10, height=math.nan),
    ]
    result = polls.live_polls_to_series(
        spark, data_with(sensor_polls=rows, metric_labels=[HEIGHT_LABEL])
    )
    assert_same_rows(
        result,
        [
            (*HEIGHT_LABEL.values(), offset_to_micros(0), -32.0),
            (*HEIGHT_LABEL.values(), offset_to_micros(10), None),
        ],
    )
