"""Test which samples the delivery audit reconciles with the topic. All timestamps and readings are synthetic."""

import math
import random
from datetime import timedelta, timezone

import pytest

from rotorwake.operators import topic_audits
from rotorwake.schemas import MESSAGE_SCHEMA
from tests.building import BASE_EPOCH_S, make_df, epoch_to_datetime, message
from tests.comparing import assert_same_rows, collect_rows


def sample(flight_id, offset_s, battery=80.0, **overrides):
    row = {
        "flight_id": flight_id,
        "elapsed_s": offset_s,
        "ts_iso": epoch_to_datetime(BASE_EPOCH_S + offset_s).isoformat(),
    }
    return row | {"battery_percent": battery} | overrides


def run_audit(spark, samples, events):
    """Audit `samples` against keyless events given as (time offset in seconds, battery reading) pairs."""
    messages = [
        message(n, {"timestamp": BASE_EPOCH_S + offset_s, "battery": battery}, None)
        for n, (offset_s, battery) in enumerate(events)
    ]
    return topic_audits.audit_replay_delivery(
        make_df(spark, samples), make_df(spark, messages, MESSAGE_SCHEMA)
    )


@pytest.mark.parametrize(("limit", "blocks"), [(1_000, 1), (100, 2)])
def test_unreplayed_flight_is_reduced_to_one_row_per_block_before_join(
    spark, monkeypatch, limit_task_rows, limit, blocks
):
    limit_task_rows(limit)
    join_inputs = []
    original_reading_runs = topic_audits._reading_runs

    def capture_reading_runs(samples):
        join_inputs.append(original_reading_runs(samples))
        return join_inputs[-1]

    monkeypatch.setattr(topic_audits, "_reading_runs", capture_reading_runs)
    offsets_s = range(0, 1_200, 10)
    samples = [
        sample(flight_id, offset_s, battery)
        for flight_id, battery in (("sent", 80), ("lost", 40))
        for offset_s in offsets_s
    ]
    result_df = run_audit(spark, samples, [(offset_s, 80) for offset_s in offsets_s])
    assert_same_rows(
        result_df, [("sent", 120, 120, None, "complete"), ("lost", 120, 0, 0.0, "none")]
    )
    assert join_inputs[0].filter("flight_id = 'lost'").count() == blocks


@pytest.mark.parametrize(
    "limit", [1_000, 40, 5], ids=["whole keys", "blocks by time", "blocks by count"]
)
def test_pruning_keeps_all_delivered_samples(spark, limit_task_rows, limit):
    limit_task_rows(limit)
    rng = random.Random(1)
    samples = []
    events = []
    expected = []
    formatters = [
        lambda ts: ts.astimezone(timezone(timedelta(minutes=345))).isoformat(),
        lambda ts: ts.astimezone(timezone(timedelta(minutes=-210))).isoformat(" "),
        lambda ts: ts.isoformat().replace("+00:00", "Z"),
        lambda ts: ts.isoformat().replace("+00:00", ""),
    ]
    for flight_no, format_ts in enumerate(formatters):
        undelivered = []
        for offset_s in range(0, 1_800, 20):
            clock_s = 10_000 * flight_no + offset_s + rng.choice([0, 0.25, 19.5, 3_601])
            battery = rng.choice([None, math.nan, 0.0, -0.0, 49.5, 1e300])
            samples.append(
                sample(
                    f"f{flight_no}",
                    offset_s,
                    battery,
                    ts_iso=format_ts(epoch_to_datetime(BASE_EPOCH_S + clock_s)),
                )
            )
            if rng.random() < 0.06:
                events.append((clock_s, 0 if battery == 0 else battery))
            else:
                undelivered.append(float(offset_s))
        expected.append(
            (f"f{flight_no}", 90, 90 - len(undelivered), min(undelivered), "partial")
        )
    assert_same_rows(run_audit(spark, samples + samples[::7], events), expected)


@pytest.mark.parametrize("limit", [1_000, 3])
def test_audits_edge_case_rows(spark, limit_task_rows, limit):
    limit_task_rows(limit)
    samples = [
        *(sample(None, offset_s) for offset_s in (0, 120)),
        sample("untimed", 120, elapsed_s=None),
        *(sample("untimed", offset_s) for offset_s in (240, 240, 840)),
        sample("torn", 0, ts_iso=None),
        sample("torn", 1, ts_iso="2024-10-27T03:35:61Z"),
        sample("torn", 2),
        sample("inexact", 0, elapsed_s=0.1 + 0.2),
    ]
    assert set(collect_rows(run_audit(spark, samples, [(120, 80), (120, 80)]))) == {
        (None, 2, 1, 0.0, "partial"),
        ("untimed", 2, 0, 240.0, "none"),
        ("torn", 1, 0, 2.0, "none"),
        ("inexact", 1, 0, 0.1 + 0.2, "none"),
    }


def test_handles_empty_samples_or_events(spark):
    assert_same_rows(
        run_audit(spark, [sample("lost", 1), sample("lost", 2)], []),
        [("lost", 2, 0, 1.0, "none")],
    )
    assert run_audit(spark, [], [(1, 80)]).isEmpty()
