"""Test the JSON Lines export against Spark's JSON writer, using synthetic samples and edge-case strings."""

import random
import struct

from rotorwake.functions.json_text import to_json_object
from rotorwake.functions.readings import finite
from rotorwake.operators.quality import sample_json_lines
from rotorwake.schemas import LOG_COLUMNS, SENSORS, STRING_COLUMNS
from tests.building import MISSING_VALUES, make_df

NUMBERS = (
    *MISSING_VALUES,
    0.0,
    -0.0,
    7.0,
    -100.0,
    10.05,
    0.1 + 0.2,
    1e7,
    -1e-10,
    5e-324,
    -1.7976931348623157e308,
)
TEXTS = (None, "", "null", '["a\\", -1.0]', " grün\n\t\x00😀 ", "]")


def test_packing_preserves_json_lines_exactly(spark, any_layout):
    rng = random.Random(5)

    def generate_number():
        return (
            rng.choice(NUMBERS)
            if rng.random() < 0.8
            else struct.unpack("d", rng.randbytes(8))[0]
        )

    elapsed_times = [
        0.0,
        0.1 + 0.2,
        1.0004,
        *(i * 7_001 / 1000 for i in range(1, 300)),
        12_345_678.901,
    ]
    rows = [
        {"flight_id": "a", "elapsed_s": elapsed_s}
        | {name: generate_number() for name in SENSORS}
        | {name: rng.choice(TEXTS) for name in STRING_COLUMNS}
        for elapsed_s in elapsed_times
    ]
    reference_df = make_df(spark, rows).withColumns(
        {name: finite(name) for name in SENSORS}
    )
    expected = sorted(
        reference_df.select("elapsed_s", to_json_object(LOG_COLUMNS)).collect()
    )
    lines = sample_json_lines(make_df(spark, rows + rows[:9])).collect()
    assert sorted(lines) == [
        ("a", row_no, *line) for row_no, line in enumerate(expected, 1)
    ]
