"""Append streaming polls to CSV flight logs and upload each log to the object store when its run stops."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwake.jobs.logs import KEY_PREFIX, upload_objects
from rotorwake.operators import recording
from rotorwake.operators.landing import (
    DEFAULT_LANDING_CONFIG,
    LandingConfig,
    detect_sustained_condition,
    take_until_sustained,
)
from rotorwake.operators.skew import join_lookup
from rotorwake.operators.timeline import running_sum
from rotorwake.schemas import POLL_SCHEMA, STOP_SCHEMA
from rotorwake.session import get_shuffle_partitions
from rotorwake.sinks.incremental import KeyedTable
from rotorwake.sinks.named_files import log_name, write_flight_logs
from rotorwake.sources.tables import read_table_stream
from rotorwake.storage import to_absolute_uri, materialise
from rotorwake.streaming.running import Queries, start_foreach_batch

# Complete per-run state. `kept_bytes` is the current log size, used as the next batch's write offset.
_RUN_SCHEMA = """
    run_id BIGINT, flight_id STRING, first STRUCT<monotonic_s: DOUBLE, polled_at: TIMESTAMP, utc_offset_min: INT>,
    kept_bytes BIGINT, record_count BIGINT, last_elapsed_s DOUBLE, height_sum DOUBLE, height_count BIGINT,
    landed_since_s DOUBLE, stopped BOOLEAN, object_key STRING
"""


def _get_runs_table(spark: SparkSession, checkpoint_path: str) -> KeyedTable:
    return KeyedTable(spark, f"{checkpoint_path}/runs", _RUN_SCHEMA, ("run_id",))


def _get_open_runs(
    batch: DataFrame, previous_state: DataFrame, is_timed_out: Column
) -> DataFrame:
    """Return the batch's runs that had not already stopped, with their earliest `stop_s` and new `stopped` flag."""
    # Stop events have a null poll_id, so they sort before polls with the same time.
    first_clock = F.min_by(
        recording.clock_struct(), F.struct(*recording.POLL_ORDER, "stop_id")
    )
    batch_runs = batch.groupBy("run_id").agg(
        first_clock.alias("opening"),
        F.expr("min(monotonic_s) FILTER (WHERE poll_id IS NULL) AS stop_s"),
        F.max("monotonic_s").alias("monotonic_s"),
    )
    return materialise(
        batch_runs.join(previous_state, "run_id", "left")
        .filter("stopped IS NOT TRUE")
        .fillna(0, ["kept_bytes", "record_count", "height_sum", "height_count"])
        .withColumn("first", F.coalesce("first", "opening"))
        .withColumns(
            {
                "flight_id": recording.run_flight_id(),
                "stopped": F.isnotnull("stop_s") | is_timed_out,
            }
        )
    )


def _build_new_log_rows(
    batch: DataFrame, runs: DataFrame, is_timed_out: Column, rule: LandingConfig | None
) -> DataFrame:
    """Build the log rows to append for this batch, numbered from 1 within each run."""
    polls = join_lookup(
        batch, runs.select("run_id", "first", "stop_s", "kept_bytes"), ["run_id"]
    )
    polls = polls.filter(
        F.expr("stop_s IS NULL OR monotonic_s < stop_s") & ~is_timed_out
    )
    timeline = recording.build_poll_timeline(
        polls.withColumn(
            "landed", recording.poll_is_landed(rule or DEFAULT_LANDING_CONFIG)
        )
    )
    # Carry over a landed interval from earlier batches as one synthetic row at its start time.
    landed_runs = runs.filter("landed_since_s IS NOT NULL")
    timeline = timeline.preceded_by(
        landed_runs.selectExpr(
            "run_id", "landed_since_s AS monotonic_s", "true AS landed"
        )
    )
    landing_args = ("landed", "monotonic_s", (rule or DEFAULT_LANDING_CONFIG).hold_s)
    if rule:
        timeline = take_until_sustained(timeline, *landing_args)
    numbered = detect_sustained_condition(
        timeline, *landing_args, row_no=running_sum(F.expr("int(poll_id IS NOT NULL)"))
    ).withColumns(
        {
            "lands": F.col("sustained") & bool(rule),
            "since_s": F.expr("if(landed, since.monotonic_s, NULL)"),
        }
    )
    return materialise(
        recording.to_log_rows(
            numbered.filter("poll_id IS NOT NULL"), "kept_bytes", "lands", "since_s"
        )
    )


def _update_run_state(runs: DataFrame, rows: DataFrame, files: DataFrame) -> DataFrame:
    batch_stats = rows.groupBy("run_id").agg(
        F.expr("count(*) AS rows"),
        F.expr("sum(height_cm) AS heights"),
        F.expr("count(height_cm) AS with_height"),
        F.expr("max_by(struct(elapsed_s, since_s, lands), row_no) AS last"),
    )
    updates = {
        "kept_bytes": "size_bytes",
        "record_count": "record_count + coalesce(rows, 0)",
        "last_elapsed_s": "coalesce(last.elapsed_s, last_elapsed_s)",
        "height_sum": "height_sum + coalesce(heights, 0)",
        "height_count": "height_count + coalesce(with_height, 0)",
        "landed_since_s": "last.since_s",
        "stopped": "stopped OR last.lands IS TRUE",
    }
    joined = (
        runs.join(batch_stats, "run_id", "left")
        .withColumn("name", log_name())
        .join(files, "name")
    )
    return materialise(
        joined.withColumns(
            {column: F.expr(sql_expr) for column, sql_expr in updates.items()}
        )
    )


def start_recording(
    spark: SparkSession,
    polls_path: str,
    stops_path: str,
    log_folder: str,
    store_path: str,
    checkpoint_path: str,
    key_prefix: str = KEY_PREFIX,
    every: str | None = None,
    time_limit_s: float | None = None,
    stop_when_landed: bool = False,
    max_height_cm: float = DEFAULT_LANDING_CONFIG.max_height_cm,
    max_speed_cms: float = DEFAULT_LANDING_CONFIG.max_speed_cms,
    hold_s: float = DEFAULT_LANDING_CONFIG.hold_s,
    crlf: bool = True,
) -> Queries:
    """Append incoming polls to their run's CSV log, and upload the log on the run's first stop event.

    `time_limit_s` and `stop_when_landed` enable additional stop conditions. Batches must arrive in monotonic
    clock order for each run. Retries are idempotent: a batch rewrites the same bytes at the same offset, so a
    restart neither loses nor duplicates data. Failed uploads are logged and can be retried with `upload_logs`.
    """
    state_table = _get_runs_table(spark, checkpoint_path)
    log_root = F.lit(to_absolute_uri(spark, log_folder))
    rule = (
        LandingConfig(max_height_cm, max_speed_cms, hold_s)
        if stop_when_landed
        else None
    )
    is_timed_out = (
        F.lit(False)
        if time_limit_s is None
        else recording.run_reached_duration(time_limit_s)
    )

    def record_batch(batch: DataFrame, batch_id: int) -> None:
        runs = _get_open_runs(
            batch, state_table.look_up(batch, before=batch_id), is_timed_out
        )
        log_rows = _build_new_log_rows(batch, runs, is_timed_out, rule)
        headers = runs.selectExpr("run_id", "flight_id", "kept_bytes", "0L AS row_no")
        files = write_flight_logs(
            log_rows.unionByName(headers, allowMissingColumns=True), log_folder, crlf
        )
        runs = _update_run_state(runs, log_rows, files).drop("object_key")
        completed_logs = runs.filter("stopped").select(
            "run_id",
            F.concat(F.lit(key_prefix), "name").alias("object_key"),
            F.col("name").alias("source_path"),
            F.struct(log_root.alias("root"), "name", "size_bytes").alias("content"),
        )
        uploaded = upload_objects(
            completed_logs.repartition(get_shuffle_partitions(spark), "run_id"),
            store_path,
        )
        state_table.upsert(
            runs.join(uploaded.select("run_id", "object_key"), "run_id", "left"),
            batch_id,
        )

    stops = read_table_stream(spark, stops_path, STOP_SCHEMA).withColumnRenamed(
        "stopped_at", "polled_at"
    )
    input_stream = read_table_stream(spark, polls_path, POLL_SCHEMA).unionByName(
        stops, allowMissingColumns=True
    )
    return [
        start_foreach_batch(
            input_stream, record_batch, f"{checkpoint_path}/stream", every
        )
    ]


def read_recorded_runs(spark: SparkSession, checkpoint_path: str) -> DataFrame:
    """Return each run's current log statistics and `status` (open, uploaded or upload_failed)."""
    return (
        _get_runs_table(spark, checkpoint_path)
        .read()
        .selectExpr(
            "run_id",
            "flight_id",
            "CASE WHEN NOT stopped THEN 'open' WHEN object_key IS NULL THEN 'upload_failed' ELSE 'uploaded' END status",
            "record_count",
            "last_elapsed_s",
            "try_divide(height_sum, height_count) AS avg_height_cm",
            "if(object_key IS NULL, NULL, record_count) AS stored_records",
            "object_key",
        )
    )
