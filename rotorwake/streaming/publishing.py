"""Publish a stream of sensor polls as JSON events."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwake.operators.recording import (
    LIVE_DURATION_S,
    LIVE_MIN_MESSAGES,
    to_messages_until_limits,
    build_poll_timeline,
)
from rotorwake.operators.timeline import running_first, running_sum
from rotorwake.schemas import POLL_SCHEMA
from rotorwake.sinks.incremental import KeyedTable
from rotorwake.sources.tables import read_table_stream
from rotorwake.sources.topics import DEFAULT_TOPIC, batch_delivery_id, open_topic
from rotorwake.streaming.running import Queries, start_foreach_batch

log = logging.getLogger(__name__)

# Per-run state: the monotonic time of the first poll and the cumulative poll count.
_RUN_SCHEMA = "run_id BIGINT, monotonic_s DOUBLE, polls BIGINT"


def start_publishing(
    spark: SparkSession,
    polls_path: str,
    target: str,
    checkpoint_path: str,
    topic: str = DEFAULT_TOPIC,
    every: str | None = None,
    duration_s: float | None = LIVE_DURATION_S,
    min_messages: int = LIVE_MIN_MESSAGES,
) -> Queries:
    """Publish incoming polls until their run reaches both `duration_s` and `min_messages`.

    Batches must arrive in order for each run. Earlier polls are represented by a single state row per run.
    """
    destination = open_topic(spark, target, topic)
    state_table = KeyedTable(spark, f"{checkpoint_path}/runs", _RUN_SCHEMA, ("run_id",))

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        polls = build_poll_timeline(batch.withColumn("polls", F.lit(1))).preceded_by(
            state_table.look_up(batch, before=batch_id)
        )
        numbered = polls.scan(
            first=running_first(F.struct("monotonic_s")), row_no=running_sum("polls")
        )
        messages = to_messages_until_limits(
            numbered.filter("poll_id IS NOT NULL"), duration_s, min_messages
        )
        delivery_id = batch_delivery_id(spark, checkpoint_path, batch_id)
        sent_count = destination.publish(
            messages.withColumn("partition_id", F.col("run_id")), delivery_id
        )
        updated_state = polls.rows.groupBy("run_id").agg(
            F.min("monotonic_s").alias("monotonic_s"), F.sum("polls").alias("polls")
        )
        state_table.upsert(updated_state, batch_id)
        log.info("batch %d sent %d messages to topic %s", batch_id, sent_count, topic)

    poll_stream = read_table_stream(spark, polls_path, POLL_SCHEMA)
    return [
        start_foreach_batch(
            poll_stream, publish_batch, f"{checkpoint_path}/stream", every
        )
    ]
