"""Per-batch metrics for the streaming window job, used to detect lag and batches with no output.

Each batch writes its report row before Spark commits it, with counts computed from the data rather than
Spark's metrics. A batch retried after a crash writes the same row, so no batch is lost or double-counted.
"""

import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rotorwake.operators.events import validate_messages
from rotorwake.operators.windows import window_averages
from rotorwake.sinks.incremental import AppendTable
from rotorwake.sources.tables import literal_table
from rotorwake.sources.topics import DEFAULT_TOPIC, KafkaTopic, open_topic
from rotorwake.streaming.running import cached, start_foreach_batch, wait_for
from rotorwake.streaming.windows import get_current_windows_table

log = logging.getLogger(__name__)

_REPORT_SCHEMA = """
    batch_id BIGINT, started_at TIMESTAMP, duration_ms BIGINT, messages_read BIGINT, events_read BIGINT,
    total_messages BIGINT, total_rejected BIGINT, backlog BIGINT, windows_written BIGINT, windows_held BIGINT
"""
_LAG_SCHEMA = "batch_id BIGINT, broker_lag BIGINT"


def _get_report_table(spark: SparkSession, report_path: str) -> AppendTable:
    return AppendTable(spark, report_path, _REPORT_SCHEMA)


def _get_broker_lag_table(spark: SparkSession, report_path: str) -> AppendTable:
    return AppendTable(spark, f"{report_path}/_broker_lag", _LAG_SCHEMA)


def _count_windows_and_events(windows: DataFrame) -> tuple[int, int]:
    return tuple(
        windows.selectExpr("count(*)", "coalesce(sum(event_count), 0)").first()
    )


def monitor_window_averages(
    spark: SparkSession,
    source: str,
    output_path: str,
    checkpoint_path: str,
    report_path: str,
    topic: str = DEFAULT_TOPIC,
    every: str | None = None,
    batch_limit: int | None = None,
) -> DataFrame:
    """Run the streaming window job, append one report row per batch, and return the report."""
    report = _get_report_table(spark, report_path)
    windows_table = get_current_windows_table(spark, output_path)
    source_topic = open_topic(spark, source, topic)
    is_kafka = isinstance(source_topic, KafkaTopic)
    queries: list[StreamingQuery] = []

    def record_broker_lag() -> None:
        """Record Kafka lag for the last completed batch. Spark only reports the latest offsets after a batch ends."""
        if (
            is_kafka
            and queries
            and (progress := queries[0].lastProgress)
            and progress.numInputRows
        ):
            lag = literal_table(
                spark,
                [(progress.batchId, source_topic.backlog(progress.sources[0]))],
                _LAG_SCHEMA,
            )
            _get_broker_lag_table(spark, report_path).append(lag, progress.batchId)

    def get_previous_totals(batch_id: int) -> tuple[int, int, int]:
        if report.has(batch_id - 1):
            return tuple(
                report.read([batch_id - 1])
                .select("windows_held", "total_messages", "total_rejected")
                .first()
            )
        return *_count_windows_and_events(windows_table.read(before=batch_id)), 0

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        started_at = datetime.now(UTC)
        record_broker_lag()
        prev_windows, prev_messages, prev_rejected = get_previous_totals(batch_id)
        with cached(batch):
            windows = batch.filter("unix_seconds(start_time) >= 0")
            windows_table.upsert(windows, batch_id)
            num_written, num_events = _count_windows_and_events(windows)
            num_updated, prev_events = _count_windows_and_events(
                windows_table.look_up(windows, before=batch_id)
            )
            total_rejected = (
                _count_windows_and_events(batch)[1] - num_events or prev_rejected
            )
        num_read = num_events - prev_events + total_rejected - prev_rejected
        if not num_written:
            log.warning(
                "batch %d read %d messages but wrote no window", batch_id, num_read
            )
        backlog = None if is_kafka else source_topic.count() - prev_messages - num_read
        timing = (
            batch_id,
            started_at,
            (datetime.now(UTC) - started_at) // timedelta(milliseconds=1),
        )
        counts = (
            num_read,
            num_events - prev_events,
            prev_messages + num_read,
            total_rejected,
            backlog,
            num_written,
            prev_windows + num_written - num_updated,
        )
        report.append(
            literal_table(spark, [(*timing, *counts)], _REPORT_SCHEMA), batch_id
        )

    # Count rejected messages in a sentinel window before the Unix epoch, which no valid event can fall into.
    validated = validate_messages(source_topic.read_stream(batch_limit))
    with_sentinel = validated.withColumn(
        "event_time", F.coalesce("event_time", F.timestamp_seconds(F.lit(-1)))
    )
    queries.append(
        start_foreach_batch(
            window_averages(with_sentinel),
            write_batch,
            checkpoint_path,
            every,
            "update",
        )
    )
    wait_for(queries)
    record_broker_lag()
    return read_progress(spark, report_path)


def read_progress(spark: SparkSession, report_path: str) -> DataFrame:
    """Return the progress report. `is_behind` flags batches whose backlog exceeds the number of messages read.

    For Kafka sources, the backlog is null for the latest batch of a running job and the last batch before a crash.
    """
    return (
        _get_report_table(spark, report_path)
        .read()
        .join(_get_broker_lag_table(spark, report_path).read(), "batch_id", "left")
        .withColumn("backlog", F.coalesce("backlog", "broker_lag"))
        .drop("broker_lag")
        .selectExpr(
            "*",
            "backlog > messages_read AS is_behind",
            "windows_written = 0 AS wrote_nothing",
        )
    )
