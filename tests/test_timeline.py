"""Test block-wise scans against a plain Python loop over each key."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from rotorwake.operators import skew, timeline
from rotorwake.operators.numbering import add_row_numbers
from rotorwake.operators.timeline import BLOCK, Timeline
from tests.building import make_df
from tests.comparing import assert_same_rows, get_physical_plan

SCHEMA = "key STRING, place BIGINT, value BIGINT"


@pytest.fixture(scope="module")
def rows():
    """Generate rows with runs of consecutive nulls, so that some blocks contain only nulls."""
    rng = random.Random(5)
    return [
        {
            "key": key,
            "place": position,
            "value": None if position // 9 % 3 == 0 else rng.choice([None, 1, 1, 2, 7]),
        }
        for key, row_count in (("a", 300), ("b", 12), ("c", 1))
        for position in sorted(rng.sample(range(2 * row_count), row_count))
    ]


def expected_scan(rows):
    for key, group in groupby(rows, key=lambda row: row["key"]):
        values, run_no, run_start = [], None, None
        for row_no, row in enumerate(group, 1):
            preceding, value = list(values), row["value"]
            if value is not None:
                values.append(value)
                if preceding[-1:] != [value]:
                    run_no = (run_no or 0) + 1
                    run_start = row["place"]
            inclusive = (
                (values[0], values[-1], sum(values)) if values else (None, None, None)
            )
            exclusive = (preceding[-1], max(preceding)) if preceding else (None, None)
            yield key, row["place"], row_no, *inclusive, *exclusive, run_no, run_start


def assert_scan_matches_reference(input_timeline, rows):
    value_changed = F.col("before.value") != F.col("point.value")
    aggregates = {
        "row_no": timeline.row_no(),
        "earliest": timeline.running_first("value"),
        "latest": timeline.running_last("value"),
        "total": timeline.running_sum("value"),
        "previous": timeline.previous_value("value"),
        "previous_max": timeline.previous_max("value"),
        "run_no": timeline.run_no(value_changed),
        "run_start": timeline.run_start(value_changed, "place"),
    }
    point = F.when(F.isnotnull("value"), F.struct("place", "value"))
    result_df = input_timeline.without_copies().scan(point=point, **aggregates)
    assert_same_rows(
        result_df.select("key", "place", *aggregates), list(expected_scan(rows))
    )


@pytest.mark.parametrize("block_size", [1, 4, 50, 10_000])
def test_scan_is_independent_of_block_size(spark, rows, block_size):
    blocks_df = make_df(spark, rows + rows[::3], SCHEMA).withColumn(
        BLOCK, F.expr(f"place DIV {block_size}")
    )
    assert_scan_matches_reference(
        Timeline(blocks_df, ("key",), ("place",), is_split=F.lit(True)), rows
    )


def test_unskewed_keys_need_one_shuffle_and_no_join(spark, rows):
    input_timeline = Timeline.of(
        make_df(spark, rows + rows[::3], SCHEMA), "key", ("place",), F.col("place")
    )
    assert_scan_matches_reference(input_timeline, rows)
    plan = get_physical_plan(
        input_timeline.without_copies().scan(row_no=timeline.row_no())
    )
    assert plan.count("Exchange") == plan.count("Sort ") == 1 and "Join" not in plan


@pytest.mark.parametrize(
    ("grid", "copies", "is_counted"),
    [
        ("place DIV 40", 1, False),
        ("place DIV 40", 500, True),
        ("0", 1, True),
        ("place", 1, True),
    ],
    ids=["fitting grid", "flood of copies", "frozen clock", "too many blocks"],
)
def test_blocks_respect_task_row_limit_for_any_grid(
    spark, rows, limit_task_rows, grid, copies, is_counted
):
    limit_task_rows(50)
    input_timeline = Timeline.of(
        make_df(spark, rows + rows[7:8] * copies, SCHEMA),
        "key",
        ("place",),
        F.expr(grid),
    )
    block_sizes = (
        input_timeline.rows.groupBy(*input_timeline.block_keys).count().collect()
    )
    assert max(row["count"] for row in block_sizes) <= 50 and len(block_sizes) <= 50
    assert [row.block for row in block_sizes if row.key != "a"] == [0, 0]
    assert ("Union" in get_physical_plan(input_timeline.rows)) == is_counted
    assert_scan_matches_reference(input_timeline, rows)


def test_all_keys_are_split_when_skewed_key_count_exceeds_limit(
    spark, rows, limit_task_rows, monkeypatch
):
    limit_task_rows(5)
    monkeypatch.setattr(skew, "MAX_NAMED_KEYS", 1)
    input_timeline = Timeline.of(
        make_df(spark, rows, SCHEMA), "key", ("place",), F.col("place")
    )
    assert input_timeline.rows.filter(~input_timeline.is_split).isEmpty()
    assert_scan_matches_reference(input_timeline, rows)


def test_rows_are_numbered_across_partitions_by_code_point(spark):
    keys = [
        f"{prefix}{number}"
        for prefix in ("a", "B", "é", "\U0001f681", "～")
        for number in range(200)
    ]
    partitioned_df = make_df(
        spark, [{"key": key} for key in keys], "key STRING"
    ).repartitionByRange(7, "key")
    numbered_df = add_row_numbers(
        partitioned_df.sortWithinPartitions("key"), "row_no"
    ).select("row_no", "key")
    assert_same_rows(numbered_df, list(enumerate(sorted(keys), 1)))
