"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rotorwake.arrow_groups import rebatch_by_group
from rotorwake.operators import logs, quality, recording, skew
from rotorwake.operators.csv_records import to_pages
from rotorwake.operators.events import drone_events
from rotorwake.operators.windows import window_averages
from rotorwake.plans import flights, topic
from rotorwake.plans.data_folder import LOG_FILES, MESSAGES, POLLS, archive, table_path
from rotorwake.schemas import STRING_COLUMNS
from rotorwake.sources.files import with_sizes
from rotorwake.sources.tables import read_polls
from tests.comparing import assert_same_rows, get_physical_plan


def get_scanned_columns(plan):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_window_averages_use_partial_aggregation_and_one_shuffle(spark, small_data):
    averages = window_averages(
        drone_events(spark.read.parquet(table_path(small_data, MESSAGES))), ["msg_key"]
    )
    assert re.findall("HashAggregate|Exchange", get_physical_plan(averages)) == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    plan = get_physical_plan(averages, "formatted")
    assert (
        get_scanned_columns(plan) == [["msg_key", "msg_value"]]
        and "PushedFilters: [IsNotNull(msg_key)]" in plan
    )


def test_unskewed_flights_use_one_column_pruned_scan_and_one_shuffle(spark, small_data):
    triggers = flights.landing_triggers(spark, small_data)
    assert get_physical_plan(triggers).count("Exchange") == 1
    assert get_scanned_columns(get_physical_plan(triggers, "formatted")) == [
        ["flight_id", "elapsed_s", "height_cm", "speed_cms"]
    ]


def test_only_skewed_flight_is_scanned_twice(spark, awkward_data, limit_task_rows):
    limit_task_rows(2_000)
    plan = get_physical_plan(flights.landing_triggers(spark, awkward_data), "formatted")
    full_scan, skewed_scan = re.split(r"\(\d+\) Scan parquet", plan)[1:]
    assert (
        "PushedFilters" not in full_scan
        and "EqualTo(flight_id,flight_0)" in skewed_scan
    )
    assert "Broadcast" not in plan and "SinglePartition" not in plan


def test_wide_rows_are_scanned_once_even_if_all_keys_are_split(
    spark, awkward_data, limit_task_rows, monkeypatch
):
    limit_task_rows(115)
    monkeypatch.setattr(skew, "MAX_NAMED_KEYS", 0)
    monkeypatch.setattr(
        "rotorwake.operators.timeline._misfits", lambda blocks, key: None
    )
    polls = read_polls(spark, table_path(awkward_data, POLLS))
    results = {
        "temp_c": flights.truncate_after_landing(spark, awkward_data),
        "temperature": recording.truncate_polls_at_stop(polls, time_limit_s=10_000.0),
        "battery": recording.build_live_messages(polls),
    }
    for column, result in results.items():
        assert (
            sum(
                column in scan
                for scan in get_scanned_columns(get_physical_plan(result, "formatted"))
            )
            == 1
        )


def test_lateness_profile_decodes_topic_once(spark, small_data):
    profile = topic.event_lateness_profile(spark, small_data)
    profile.collect()
    final_plan = get_physical_plan(profile).partition("Initial Plan")[0]
    assert final_plan.count("FileScan") == 1 and re.search(
        r"ReusedExchange \[partition_id#\w+, block", final_plan
    )


def test_delivery_audit_avoids_hash_aggregate_and_second_sort_of_samples(
    spark, awkward_data
):
    plan = get_physical_plan(topic.replay_delivery_audit(spark, awkward_data))
    grouping_keys = [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"HashAggregate\(keys=\[(.*?)\]", plan)
    ]
    assert [keys for keys in grouping_keys if "flight_id" in keys] == [
        ["flight_id"]
    ] * 2
    assert plan.count("Sort [flight_id") == 1


def test_export_packs_readings_before_shuffle(spark, awkward_data):
    plan = get_physical_plan(
        quality.sample_json_lines(archive(spark, awkward_data)), "formatted"
    )
    (shuffle_input,) = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert set(re.findall(r"(\w+)#", shuffle_input)) == {
        "flight_id",
        "ms",
        "exact_s",
        "packed",
        *STRING_COLUMNS,
    }


def test_latest_file_selection_avoids_shuffle_and_duplicate_check_avoids_join(
    spark, small_data
):
    files = with_sizes(spark.read.parquet(table_path(small_data, LOG_FILES)))
    assert "Exchange hashpartitioning" not in get_physical_plan(
        logs.get_latest_files(files)
    )
    unsplit_plan, split_plan = get_physical_plan(logs.validate(to_pages(files))).split(
        "\n   +- "
    )
    assert "FileScan" in unsplit_plan and not re.search("Exchange|Join", unsplit_plan)
    assert "FileScan" not in split_plan


@pytest.mark.parametrize(
    ("limit_bytes", "strategy"), [(10_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(
    spark, monkeypatch, limit_bytes, strategy
):
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", limit_bytes)
    joined = skew.join_lookup(
        spark.range(3), spark.range(2).selectExpr("id", "-id AS value"), ["id"], "left"
    )
    assert strategy in get_physical_plan(joined)
    assert_same_rows(joined, [(0, 0), (1, -1), (2, None)])


@settings(deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(st.tuples(st.sampled_from("ab"), st.integers(0, 2))),
    cuts=st.lists(st.integers(0, 30)),
)
def test_rebatching_keeps_groups_intact_for_any_batch_boundaries(rows, cuts):
    rows = sorted(rows)
    full_batch = pa.record_batch(
        [[key for key, _ in rows], [block for _, block in rows]], ["key", "block"]
    )
    batches = [
        full_batch[start:end] for start, end in pairwise([0, *sorted(cuts), None])
    ]
    groups = [
        [tuple(row.values()) for row in batch[start:end].to_pylist()]
        for batch, group_offsets in rebatch_by_group(batches, ["key", "block"])
        for start, end in pairwise(group_offsets)
    ]
    assert groups == [[row] * rows.count(row) for row in sorted(set(rows))]
