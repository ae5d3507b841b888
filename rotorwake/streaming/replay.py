"""Replay CSV logs to a topic in batches and record what was sent in a ledger.

A queue table assigns each file a sequence number and a batch. It stores only paths; each batch reads its own
files. Spark's file source does not guarantee ordering, so the stream reads trigger files instead: one
interchangeable file per scheduled batch. The Nth trigger file consumed starts batch N of the queue.
"""

import logging
import math
from time import monotonic, sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwake.functions.file_names import is_csv
from rotorwake.operators.replay import (
    number_files,
    count_replay_records,
    replay_messages,
)
from rotorwake.operators.timeline import BLOCK, Timeline, running_sum
from rotorwake.sinks.incremental import AppendTable
from rotorwake.sources.files import LISTING_SCHEMA, list_files, read_listed_pages
from rotorwake.sources.tables import read_table_stream
from rotorwake.sources.topics import DEFAULT_TOPIC, batch_delivery_id, open_topic
from rotorwake.storage import materialise_with_metrics
from rotorwake.streaming.running import cached, start_foreach_batch, wait_for

log = logging.getLogger(__name__)

MIN_RATE_HZ = 0.1  # Lower message rates are clamped to this value

_QUEUE_SCHEMA = f"{LISTING_SCHEMA}, file_no BIGINT, batch_no BIGINT"
_BATCH_TRIGGER_SCHEMA = "id BIGINT"
_LEDGER_SCHEMA = """
    file_path STRING, file_no BIGINT, sent_count BIGINT, skipped_count BIGINT, first_time TIMESTAMP, last_time TIMESTAMP
"""
_FILES_PER_BLOCK = 100_000


def _get_ledger_table(spark: SparkSession, work_path: str) -> AppendTable:
    return AppendTable(spark, f"{work_path}/ledger", _LEDGER_SCHEMA)


def _enqueue_new_files(
    queue: AppendTable, files: DataFrame, files_per_batch: int
) -> int:
    """Append files that are not already queued, in name order, and return the total batch count."""
    queued_files = queue.read()
    file_count, batch_count = queued_files.selectExpr(
        "count(*)", "coalesce(max(batch_no) + 1, 0)"
    ).first()
    # Sorting scans its input twice, so materialise the new files first.
    new_files, metrics = materialise_with_metrics(
        files.join(queued_files.select("file_path"), "file_path", "left_anti"),
        count=F.count("*"),
    )
    if new_file_count := metrics["count"]:
        numbered = number_files(new_files)
        batch_no = F.expr(f"{batch_count} + (file_no - 1) DIV {files_per_batch}")
        queue.append(
            numbered.withColumns(
                {"batch_no": batch_no, "file_no": F.col("file_no") + file_count}
            ),
            batch_count,
        )
    return batch_count + math.ceil(new_file_count / files_per_batch)


def _append_batch_triggers(
    triggers: AppendTable, batch_count: int, max_batches: int | None
) -> int:
    """Append triggers for up to `max_batches` more batches (all if None) and return the total trigger count."""
    existing_count = triggers.read().count()
    target_count = (
        batch_count
        if max_batches is None
        else min(batch_count, existing_count + max_batches)
    )
    if target_count > existing_count:
        triggers.append(
            triggers.spark.range(
                existing_count,
                target_count,
                numPartitions=target_count - existing_count,
            ),
            existing_count,
        )
    return target_count


def replay_in_batches(
    spark: SparkSession,
    log_path: str,
    target: str,
    work_path: str,
    topic: str = DEFAULT_TOPIC,
    files_per_batch: int = 10,
    max_batches: int | None = None,
    rate_hz: float | None = None,
) -> DataFrame:
    """Publish the CSV files in name order, `files_per_batch` at a time, and return the current ledger.

    The queue, checkpoint and ledger are stored in `work_path`. To resume after `max_batches` or a failure,
    call again with the same path; files that arrived in the meantime are sent last. If `rate_hz` is set,
    the replay sleeps between batches to limit the average rate to that many messages per second.
    """
    queue = AppendTable(spark, f"{work_path}/queue", _QUEUE_SCHEMA)
    triggers = AppendTable(spark, f"{work_path}/tickets", _BATCH_TRIGGER_SCHEMA)
    batch_count = _enqueue_new_files(
        queue, list_files(spark, log_path, is_csv()), files_per_batch
    )
    if not batch_count:
        log.error("there is no CSV file in %s; nothing was sent", log_path)
    queued_files = queue.read()
    ledger = _get_ledger_table(spark, work_path)
    destination = open_topic(spark, target, topic)

    def publish_batch(_: DataFrame, batch_id: int) -> None:
        if ledger.has(batch_id):
            return
        start_time = monotonic()
        with cached(
            read_listed_pages(
                spark, log_path, queued_files.filter(F.col("batch_no") == batch_id)
            )
        ) as pages:
            messages = replay_messages(pages, "file_no", "event_time").withColumn(
                "partition_id", F.lit(0)
            )
            sent_count = destination.publish(
                messages, batch_delivery_id(spark, work_path, batch_id)
            )
            ledger.append(count_replay_records(pages, messages), batch_id)
        log.info(
            "batch %d replayed %d messages to topic %s", batch_id, sent_count, topic
        )
        if rate_hz is not None:
            sleep(
                max(
                    0.0,
                    start_time + sent_count / max(rate_hz, MIN_RATE_HZ) - monotonic(),
                )
            )

    if _append_batch_triggers(triggers, batch_count, max_batches):
        trigger_stream = read_table_stream(
            spark, triggers.path, _BATCH_TRIGGER_SCHEMA, files_per_batch=1
        )
        wait_for(
            [
                start_foreach_batch(
                    trigger_stream, publish_batch, f"{work_path}/checkpoint", None
                )
            ]
        )
    return read_replay_ledger(spark, work_path)


def read_replay_ledger(spark: SparkSession, work_path: str) -> DataFrame:
    """Return one row per replayed file, with the cumulative message count in `total_sent`."""
    entries = (
        _get_ledger_table(spark, work_path)
        .read()
        .withColumn(BLOCK, F.expr(f"file_no DIV {_FILES_PER_BLOCK}"))
    )
    timeline = Timeline(entries, keys=(), order=("file_no",), is_split=F.lit(True))
    return timeline.scan(total_sent=running_sum("sent_count")).select(
        "file_path",
        "file_no",
        "sent_count",
        "skipped_count",
        "total_sent",
        "first_time",
        "last_time",
    )
