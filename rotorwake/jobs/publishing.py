"""Jobs that publish JSON events. `target` is `kafka://host:port` or the path of a topic table.

The messages from one call form a delivery. Pass a `delivery` id to let `aggregate_topic` read only those messages.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwake.functions.file_names import is_csv
from rotorwake.operators.recording import (
    LIVE_DURATION_S,
    LIVE_MIN_MESSAGES,
    build_live_messages,
)
from rotorwake.operators.replay import MESSAGE_LEDGER_SCHEMA, replay_messages
from rotorwake.sources.files import list_files, read_pages
from rotorwake.sources.tables import literal_table, read_polls
from rotorwake.sources.topics import DEFAULT_TOPIC, open_topic
from rotorwake.storage import materialise

log = logging.getLogger(__name__)


def replay_logs(
    spark: SparkSession,
    log_path: str,
    target: str,
    topic: str = DEFAULT_TOPIC,
    delivery: str | None = None,
) -> DataFrame:
    """Publish the records of all CSV files as events, ordered by file name, and return the messages."""
    if list_files(spark, log_path, is_csv()).isEmpty():
        log.error("there is no CSV file in %s; nothing was sent", log_path)
        return literal_table(spark, [], MESSAGE_LEDGER_SCHEMA)
    messages_df = replay_messages(read_pages(spark, log_path, is_csv()))
    sent_count = open_topic(spark, target, topic).publish(
        messages_df.withColumn("partition_id", F.lit(0)), delivery
    )
    log.info("replayed %d messages to topic %s", sent_count, topic)
    return messages_df


def publish_polls(
    spark: SparkSession,
    polls_path: str,
    target: str,
    topic: str = DEFAULT_TOPIC,
    duration_s: float | None = LIVE_DURATION_S,
    min_messages: int = LIVE_MIN_MESSAGES,
    delivery: str | None = None,
) -> DataFrame:
    """Publish each run's polls until both `duration_s` and `min_messages` are reached, and return the messages."""
    messages_df = materialise(
        build_live_messages(read_polls(spark, polls_path), duration_s, min_messages)
    )
    sent_count = open_topic(spark, target, topic).publish(
        messages_df.withColumn("partition_id", F.col("run_id")), delivery
    )
    log.info("sent %d messages to topic %s", sent_count, topic)
    return messages_df
