"""Test JSON event decoding against Python's JSON parser."""

import json
import math
import random

from pyspark.sql import functions as F

from rotorwake.operators.events import decode_events, event_payload, validate_messages
from rotorwake.operators.windows import (
    circular_yaw_windows,
    legacy_window_averages,
    window_averages,
)
from rotorwake.schemas import MEASURE_SCHEMA, MEASURES, MESSAGE_SCHEMA
from tests.building import BASE_EPOCH_S, make_df, message, epoch_to_micros
from tests.comparing import assert_same_rows

# Synthetic payloads; most are deliberately invalid.
EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"5",
    b"{}",
    b'[{"timestamp": 1}]',
    b'{"timestamp": 1} trailing',
    b'{"timestamp": 1}{"timestamp": 2}',
    b'{"timestamp": 1}, {"timestamp": 2}',
    b'{"timestamp": 1}]',
    b'{"timestamp": 1}}',
    b' {"timestamp": 1}\r\n',
    b'{"timestamp": 1,}',
    b"{'timestamp': 1}",
    b'{"timestamp": 01}',
    b'\xef\xbb\xbf{"timestamp": 1}',
    b'{"timestamp": 1, "note": "\xff"}',
    b'{"timestamp": 1, "note": "a } and INF, s\xc3\xbcd"}',
    b'{"Timestamp": 1}',
    b'{"timestamp": null}',
    b'{"timestamp": "1"}',
    b'{"timestamp": ""}',
    b'{"timestamp": true}',
    b'{"timestamp": [1]}',
    b'{"timestamp": NaN}',
    b'{"timestamp": "NaN"}',
    b'{"timestamp": -Infinity}',
    b'{"timestamp": 1e400}',
    b'{"timestamp": -0.5}',
    b'{"timestamp": -0.0}',
    b'{"timestamp": 4000000000}',
    b'{"timestamp": 1e30}',
    b'{"timestamp": 3999999999.999999}',
    b'{"timestamp": 1730000000.0000007}',
    b'{"timestamp": 1.73E9, "height": 12345678901234567890123456789012345678901234567890}',
    b'{"time\\u0073tamp": 7}',
    b'{"timestamp": 1, "timestamp": 2}',
    b'{"timestamp": 1, "timestamp": null}',
    b'{"timestamp": "x", "timestamp": 2}',
    b'{"timestamp": 1, "height": 2, "height": "x"}',
    b'{"timestamp": 1, "height": "5", "pitch": false, "roll": [1], "yaw": {"yaw": 1, "yaw": 2}, "battery": 9}',
    b'{"timestamp": 1, "height": Infinity, "yaw": 3}',
    b'{"timestamp": 1, "height": +INF}',
    b'{"timestamp": 1, "height": +Infinity}',
    b'{"note": {"timestamp": 1}}',
    b'{"timestamp": 1, "note": {"height": 5}, "_rejected": "x"}',
    b'{"timestamp": 1, "note": "' + b"x\\n" * 200_000 + b'", "height": "n/a"}',
]


def make_corrupted_payloads(count):
    """Yield payloads made by inserting, replacing or removing up to three bytes in a valid event."""
    rng = random.Random(13)
    valid_payloads = [
        b'{"timestamp": 1730000000.25, "height": 81.5, "pitch": -2, "roll": 1e1, "yaw": NaN, "battery": null}',
        b'{"yaw":[1,{"a":"b\\""}],"timestamp":12,"height":"x","n":{"roll":2},"pitch":3}',
    ]
    for _ in range(count):
        payload = bytearray(rng.choice(valid_payloads))
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(payload) + 1)
            inserted = rng.sample(b'{}[]",:\\ 0e-.\n\x00\xc3', rng.randint(0, 1))
            payload[position : position + rng.randint(0, 1)] = inserted
        yield bytes(payload)


def to_finite_float(value):
    return (
        float(value) if type(value) in (int, float) and math.isfinite(value) else None
    )


def expected_inspection(payload):
    """Return the rejection reason for an invalid payload, or the event time and measures for a valid one."""
    if not payload:
        return "empty"
    try:
        fields = json.loads(payload.decode())
    except ValueError:
        return "malformed"
    if not isinstance(fields, dict):
        return "malformed"
    if fields.get("timestamp") is None:
        return "no_timestamp"
    if (seconds := to_finite_float(fields["timestamp"])) is None:
        return "bad_timestamp"
    if not 0 <= seconds < 4e9:
        return "out_of_range"
    return [
        int(seconds) * 10**6 + round(seconds % 1 * 1e6),
        *(to_finite_float(fields.get(name)) for name in MEASURES),
    ]


def test_message_validation_matches_strict_json_parser(spark):
    payloads = [*EDGE_CASE_PAYLOADS, *make_corrupted_payloads(5000)]
    validated_df = validate_messages(
        make_df(
            spark, [message(*entry) for entry in enumerate(payloads)], MESSAGE_SCHEMA
        )
    )
    rows = validated_df.select(
        "msg_offset", "reason", F.unix_micros("event_time"), *MEASURES
    ).collect()
    assert len(rows) == len(payloads)
    results = [(payloads[offset], reason or event) for offset, reason, *event in rows]
    assert [
        (payload[:200], result)
        for payload, result in results
        if result != expected_inspection(payload)
    ] == []


def test_payload_preserves_nulls_and_round_trips(spark):
    event = {
        "epoch_s": 1730613599.900001,
        "height": 0.1 + 0.2,
        "pitch": -1e-7,
        "roll": None,
        "yaw": 1e21,
    }
    payloads_df = make_df(spark, [event], f"epoch_s DOUBLE, {MEASURE_SCHEMA}").select(
        event_payload().alias("payload")
    )
    assert list(json.loads(payloads_df.first().payload).items()) == [
        ("timestamp", event["epoch_s"]),
        *((name, event.get(name)) for name in MEASURES),
    ]
    decoded_df = decode_events(
        payloads_df.selectExpr("binary(payload) AS msg_value")
    ).drop("msg_value")
    assert_same_rows(
        decoded_df,
        [(1730613599900001, *(event.get(name) for name in MEASURES))],
        tolerance=0,
    )


def decode_payloads(spark, payloads):
    return decode_events(
        make_df(
            spark, [message(*entry) for entry in enumerate(payloads)], MESSAGE_SCHEMA
        )
    )


def test_windows_are_half_open_and_keep_all_null_measures(spark):
    heights = {0: 10, 9.999999: 20, 5: None, 10: None}
    events = decode_payloads(
        spark,
        [
            {"timestamp": BASE_EPOCH_S + offset_s, "height": height}
            for offset_s, height in heights.items()
        ],
    )
    assert_same_rows(
        window_averages(events).select(
            "start_time", "end_time", "avg_height", "event_count"
        ),
        [
            (
                epoch_to_micros(BASE_EPOCH_S),
                epoch_to_micros(BASE_EPOCH_S + 10),
                15.0,
                3,
            ),
            (
                epoch_to_micros(BASE_EPOCH_S + 10),
                epoch_to_micros(BASE_EPOCH_S + 20),
                None,
                1,
            ),
        ],
    )


def test_only_legacy_windows_merge_repeated_dst_hour(spark):
    dst_epoch_s = 1762059600
    standard_epoch_s = 1762063200
    events = decode_payloads(
        spark,
        [
            {"timestamp": epoch_s}
            for epoch_s in (
                dst_epoch_s,
                standard_epoch_s + 0.5,
                standard_epoch_s + 3600,
            )
        ],
    )
    assert window_averages(events).count() == 3
    assert_same_rows(
        legacy_window_averages(events).select(
            "start_time", "event_count", "shifted_count"
        ),
        [
            (epoch_to_micros(dst_epoch_s), 2, 1),
            (epoch_to_micros(standard_epoch_s + 3600), 1, 0),
        ],
    )


def test_mean_heading_wraps_and_is_null_for_opposite_directions(spark):
    yaws = {0: 179, 1: -179, 10: 0, 11: 180, 20: 359.9999999 + 720}
    events = decode_payloads(
        spark,
        [
            {"timestamp": BASE_EPOCH_S + offset_s, "yaw": yaw}
            for offset_s, yaw in yaws.items()
        ],
    )
    assert_same_rows(
        circular_yaw_windows(events).select("start_time", "heading_deg", "steadiness"),
        [
            (epoch_to_micros(BASE_EPOCH_S), 180.0, 0.999848),
            (epoch_to_micros(BASE_EPOCH_S + 10), None, 0.0),
            (epoch_to_micros(BASE_EPOCH_S + 20), 0.0, 1.0),
        ],
    )
