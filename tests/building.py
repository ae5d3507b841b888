"""Builders for small synthetic test tables."""

import json
import math
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rotorwake.operators.samples import BLOCK_MS
from rotorwake.schemas import (
    FLIGHT_STATES,
    FLYING,
    MEASURES,
    SAMPLE_SCHEMA,
    SENSORS,
    SENTINELS,
)

BASE_EPOCH_S = 1_730_000_000
MISSING_VALUES = (None, math.nan, math.inf, -math.inf)


def epoch_to_datetime(epoch_s: float) -> datetime:
    return datetime.fromtimestamp(epoch_s, UTC)


def epoch_to_micros(epoch_s: float) -> int:
    return round(epoch_s * 1_000_000)


def make_arrow_table(rows: Iterable[Mapping], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str = SAMPLE_SCHEMA
) -> DataFrame:
    """Build a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def save(rows: Iterable[Mapping], schema: str, path: Path) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_files(base_dir: Path, contents_by_path: Mapping[str, str]) -> str:
    for path, content in contents_by_path.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_bytes(content.encode())
    return str(base_dir)


def message(
    offset: int,
    value: bytes | Mapping | None,
    key: str | None = "d1",
    stored_s: float | None = None,
) -> dict:
    """Build a message row for partition 0. The broker timestamp defaults to the event time."""
    if isinstance(value, Mapping):
        stored_s = value["timestamp"] if stored_s is None else stored_s
        value = json.dumps(value).encode()
    return {
        "partition_id": 0,
        "msg_offset": offset,
        "topic": "test",
        "msg_key": key,
        "msg_value": value,
        "record_time": epoch_to_datetime(
            BASE_EPOCH_S if stored_s is None else stored_s
        ),
        "timestamp_type": 1,
    }


def make_poll(poll_id: int, elapsed_s: float, run_id: int = 1, **readings) -> dict:
    time_fields = {
        "polled_at": epoch_to_datetime(BASE_EPOCH_S + elapsed_s),
        "utc_offset_min": -240,
        "monotonic_s": 590.0 + elapsed_s,
    }
    return {"poll_id": poll_id, "run_id": run_id, **time_fields, **readings}


def stop(stop_id: int, elapsed_s: float, run_id: int = 1) -> dict:
    time_fields = {
        "stopped_at": epoch_to_datetime(BASE_EPOCH_S + elapsed_s),
        "utc_offset_min": -240,
        "monotonic_s": 590.0 + elapsed_s,
    }
    return {"stop_id": stop_id, "run_id": run_id, **time_fields}


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def group_samples_by_flight(
    rows: Iterable[Mapping],
) -> Iterable[tuple[str, list[Mapping]]]:
    """Yield (flight_id, samples), with samples deduplicated and sorted by elapsed time."""
    rows_by_key = {(row["flight_id"], row["elapsed_s"]): row for row in rows}
    for flight_id, keys in groupby(sorted(rows_by_key), key=lambda key: key[0]):
        yield flight_id, [rows_by_key[key] for key in keys]


def _generate_edge_case_times(rng: random.Random, count: int) -> Iterable[int]:
    """Yield elapsed times in ms that step by the jobs' thresholds and frequently cross block boundaries."""
    ms = rng.choice([0, 137])
    for _ in range(count):
        yield ms
        if rng.random() < 0.04:
            ms = max(
                ms + 1,
                (ms // BLOCK_MS + rng.choice([1, 1, 3])) * BLOCK_MS
                - rng.choice([0, 1, 1500, 4000]),
            )
        else:
            ms += rng.choice(
                [500] * 24
                + [1, 450, 520, 550, 551, 1000, 2500, 5000, 5001, 60_000, 60_001]
            )


def _generate_readings(
    rng: random.Random, choices: Mapping[str, list], resample_prob: float
) -> Iterable[dict]:
    """Yield readings indefinitely, resampling each field with probability `resample_prob` per step."""
    readings = {name: rng.choice(values) for name, values in choices.items()}
    while True:
        readings = {
            name: rng.choice(values) if rng.random() < resample_prob else readings[name]
            for name, values in choices.items()
        }
        yield readings


def make_edge_case_samples(
    seed: int = 1, lengths: Iterable[int] = (2500, 600, 300, 40, 2, 1)
) -> list[dict]:
    """Build shuffled flight samples spanning many blocks, with duplicates, sentinels, failed reads and stuck sensors."""
    rng, rows = random.Random(seed), []
    choices = {
        name: [round(rng.uniform(-60, 60), 1) for _ in range(20)]
        + [0.0, *MISSING_VALUES]
        for name in SENSORS
    }
    choices |= {
        "state": [*FLIGHT_STATES, FLYING, FLYING, "0", None],
        "height_cm": [
            0.0,
            4.0,
            5.0,
            5.1,
            40.0,
            70.0,
            70.1,
            120.0,
            *SENTINELS,
            *MISSING_VALUES,
        ],
        "speed_cms": [0.0, 1.0, 2.0, 5.0, 5.001, 80.0, -3.0, 9e4, None, math.nan],
        "front_range_cm": [
            10.0,
            29.9,
            30.0,
            40.0,
            49.9,
            50.0,
            0.0,
            *SENTINELS,
            *MISSING_VALUES,
        ],
        "battery_percent": [0.0, 20.0, 29.0, 30.0, 39.0, 90.0, None, math.nan],
        "angle_yaw_deg": [-179.0, -90.0, 0.0, 1.0, 90.0, 179.0, 180.0, *MISSING_VALUES],
        "color_front": ["Unknown", "unknown", "grün", 'say "red"', None],
    }
    for flight_index, length in enumerate(lengths):
        for ms, readings in zip(
            _generate_edge_case_times(rng, length),
            _generate_readings(rng, choices, 0.12),
        ):
            timestamp = epoch_to_datetime(
                BASE_EPOCH_S + ms // 1000 + rng.choice([0] * 30 + [2, 3, 3600])
            ).isoformat()
            ts_iso = rng.choice(
                [timestamp] * 20
                + [
                    timestamp[:19],
                    timestamp[:19] + "-05:00",
                    None,
                    "2024-02-30T10:00:00Z",
                ]
            )
            row = {
                "flight_id": f"flight_{flight_index}",
                "ts_iso": ts_iso,
                "elapsed_s": ms / 1000,
                **readings,
            }
            rows += [row] * rng.choice([1] * 20 + [2, 5])
    rng.shuffle(rows)
    return rows


def make_edge_case_polls(seed: int = 2) -> list[dict]:
    """Build polls for runs spanning many blocks, with monotonic clock ties and out-of-order poll IDs."""
    rng, rows = random.Random(seed), []
    flow_values = [0.0, 3.0, 4.0, 1.0, 40.0, *MISSING_VALUES]
    choices = {
        "height": [0.0, 5.0, 5.1, 80.0, *SENTINELS, None, math.nan],
        "angle_z": [10.0, -170.0, math.inf],
    }
    choices |= dict.fromkeys(
        ("flow_velocity_x", "flow_velocity_y", "flow_x", "flow_y"), flow_values
    )
    poll_ids = iter(rng.sample(range(10_000), 10_000))
    for run_id, length in enumerate([1500, *[150] * 12, 5, 1]):
        utc_offset = rng.choice([0, -210, 330, 1080])
        for ms, readings in zip(
            _generate_edge_case_times(rng, length),
            _generate_readings(rng, choices, 0.08),
        ):
            for _ in range(rng.choice([1] * 20 + [2])):
                rows.append(
                    make_poll(
                        next(poll_ids),
                        ms / 1000,
                        run_id,
                        utc_offset_min=utc_offset,
                        **readings,
                    )
                )
    return rows


def make_edge_case_stops() -> list[dict]:
    """Build stops before, at, between and after the polls from `make_edge_case_polls`.

    Includes duplicate stops and a stop for a run with no polls.
    """
    stop_times = [
        (0, 30_000),
        (1, -5),
        (2, 0),
        (3, 7),
        (3, 7),
        (3, 2),
        (4, 10**7),
        (5, 600),
        (6, 20.25),
        (99, 3),
    ]
    return [
        stop(stop_id, elapsed_s, run_id)
        for stop_id, (run_id, elapsed_s) in enumerate(stop_times)
    ]


def make_edge_case_messages(seed: int = 3) -> list[dict]:
    """Build messages with retries, offset gaps, clock skew, and pauses and delays exactly at the thresholds."""
    rng = random.Random(seed)
    rows = []
    offsets = [-70, 16_300, 5 * 10**9]
    stored_s = 1_730_591_900.0
    for _ in range(2500):
        stored_s += rng.choice([0, 0.5, 0.5, 1, 10, 30, 60])
        if rows and rng.random() < 0.1:
            retried_message = rng.choice(rows[-20:])
            key = retried_message["msg_key"]
            value = retried_message["msg_value"]
        else:
            delay_s = rng.choice(
                [0] * 8 + [1, 30, 60, 60.000001, -60, 600, -600, 600.5, 3600, 90_000]
            )
            value = {
                name: rng.choice([1.5, -179, 179, *SENTINELS, None, math.nan, "7"])
                for name in MEASURES
            }
            value |= {
                "timestamp": stored_s - delay_s,
                "battery": rng.choice([0, 19, 20, 21, 49, 50, 90, None]),
            }
            key = rng.choice(["a", "a", "A", "b ", "", None])
            value = rng.choice([value] * 30 + [b"", None, b"{"])
        partition = rng.randrange(3)
        offsets[partition] += rng.choice([1] * 12 + [2, 62, 9_000])
        rows.append(
            message(offsets[partition], value, key, stored_s)
            | {"partition_id": partition}
        )
    return rows


def _make_malformed_csv(
    rng: random.Random, header: list[str], timestamps: list[str]
) -> str:
    numbers = [
        "1",
        "2.5",
        "0.5",
        "-100",
        " 7 ",
        "+.5e1",
        "3.",
        '"4"',
        "999.9",
        "12",
    ] * 3
    numbers += ["", "nan", "inf", "ERR", "1d", "0x1p3", "1e999", "\t5", "1 2"]
    colors = ["", "red", " süd ", "\"['red', 'light blue']\"", "['red']", '"a,b"']
    column_choices = [
        (
            timestamps
            if "time" in name or name == "ts_iso"
            else colors if "color" in name else numbers
        )
        for name in header
    ]
    lines = [",".join(header)]
    for _ in range(rng.choice([0, 1, 8, 30])):
        fields = [rng.choice(values) for values in column_choices]
        line = ",".join(rng.choice([fields] * 8 + [fields[:2], [*fields, "9"]]))
        lines += rng.choice(
            [[line]] * 10 + [[line, line], [line, ""], [lines[0]], [" "]]
        )
    newline = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "", "\ufeff", newline])
        + newline.join(lines)
        + rng.choice([newline, ""])
    )


def make_malformed_files(
    file_names: list[str], headers: list[list[str]], seed: int = 4
) -> list[dict]:
    """Build malformed CSV files with shuffled or duplicate columns, reusing file names across directories."""
    rng, rows = random.Random(seed), []
    timestamps = [
        f"2024-11-03T01:{mm_ss}-0{offset_hours}:00"
        for mm_ss in ("00:00", "00:10", "00:20", "59:55")
        for offset_hours in (4, 5)
    ]
    timestamps += [
        "2024-11-03 06:00:10",
        "2024-11-03T05:00:30.25Z",
        "1969-12-31T23:59:55Z",
    ]
    timestamps += [
        "",
        "2024-02-30T10:00:00",
        "2024-11-03T24:00:00",
        "2024-11-03",
        " 2024-11-03T05:00:00",
    ]
    for directory in ("", "a/", "a/ü b/", "b/", "c/", "d/"):
        for file_name in rng.sample(file_names, rng.randint(1, len(file_names))):
            header = rng.choice(headers)
            header = rng.choice(
                [
                    header,
                    header,
                    rng.sample(header, len(header)),
                    [*header, header[2], ""],
                ]
            )
            body = rng.choice(
                [_make_malformed_csv(rng, header, timestamps)] * 10
                + ["", None, "\ufeff\r\n"]
            )
            rows.append(
                {
                    "file_path": directory + file_name,
                    "modified_at": epoch_to_datetime(BASE_EPOCH_S + rng.randrange(3)),
                    "body": body,
                }
            )
    return rows
