"""Topic health audits: offset gaps, late events, replay delivery and active producers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwake.functions.readings import finite, valid_distance_or_null
from rotorwake.functions.times import (
    MICROS_PER_SECOND,
    to_milliseconds,
    parse_timestamp,
    period_start,
    utc_day,
)
from rotorwake.operators.events import (
    decode_events,
    delay_micros,
    validate_messages,
    value_bytes,
)
from rotorwake.operators.replay import MEASURE_TO_LOG_COLUMN
from rotorwake.operators.samples import (
    BLOCK_MS,
    build_sample_timeline,
    select_with_elapsed_ms,
)
from rotorwake.operators.skew import get_max_task_rows
from rotorwake.operators.timeline import BLOCK, Timeline, previous_max
from rotorwake.schemas import MEASURES
from rotorwake.storage import materialise

LATENESS_THRESHOLDS_S = (1, 10, 60, 600, 3_600, 86_400)

_OFFSETS_PER_BLOCK = 16_384
_OFFSETS_PER_WORD = 62
_SKETCH_BITS = 14  # 2^14 registers: a standard error of 0.8%


def _count_offset_gaps(messages: DataFrame) -> DataFrame:
    """Count the offset gaps in each partition without sorting.

    Offsets are stored in a bitmap, 62 per word, where bit 0 repeats the previous word's last offset.
    A run of consecutive offsets starts at each set bit whose next lower bit is clear.
    """
    bit_index_sql = f"pmod(msg_offset, {_OFFSETS_PER_WORD})"
    offset_bit_sql = f"named_struct('word', msg_offset - {bit_index_sql}, 'bit', int({bit_index_sql}) + 1)"
    carry_bit_sql = "named_struct('word', msg_offset + 1, 'bit', 0)"
    return (
        messages.selectExpr(
            "partition_id",
            f"inline(if({bit_index_sql} = {_OFFSETS_PER_WORD - 1}, array({offset_bit_sql}, {carry_bit_sql}), array({offset_bit_sql})))",
        )
        .groupBy("partition_id", "word")
        .agg(F.expr("bit_or(shiftleft(1L, bit)) AS bits"))
        .groupBy("partition_id")
        .agg(F.expr("sum(bit_count(shiftright(bits, 1) & ~bits)) - 1 AS offset_holes"))
    )


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Count the messages, events, bytes and missing offsets in each partition."""
    counts = (
        validate_messages(messages)
        .groupBy("partition_id")
        .agg(
            F.count("*").alias("message_count"),
            F.count("event_time").alias("event_count"),
            F.count_if(F.isnull("msg_key")).alias("keyless_count"),
            F.sum(value_bytes()).alias("value_bytes"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.max("record_time").alias("last_record_time"),
        )
    )
    return counts.join(
        _count_offset_gaps(messages).hint("merge"), "partition_id"
    ).selectExpr(
        *(name for name in counts.columns if name != "last_record_time"),
        "offset_holes",
        "last_offset - first_offset + 1 - message_count AS missing_offsets",
        "last_record_time",
    )


def profile_lateness(
    events: DataFrame, thresholds_s: Sequence[int] = LATENESS_THRESHOLDS_S
) -> DataFrame:
    """Count the keyed and keyless events that each allowed-lateness threshold would drop.

    An event is *delayed* or *early* relative to the broker timestamp, and *disordered* relative to the
    maximum event time previously seen in its partition. Offsets are unique, so bucketing them gives
    bounded blocks without a row count. Each block starts from the maximum of the preceding blocks.
    """
    packed_values = F.array(
        "msg_offset",
        F.isnotnull("msg_key").cast("long"),
        F.unix_micros("event_time"),
        delay_micros(),
    )
    block_id = F.expr(f"msg_offset DIV {get_max_task_rows(events.sparkSession)}").alias(
        BLOCK
    )
    # Blocks and their maxima read the same array with the same filter, so they share one decode and one shuffle.
    blocks = (
        events.select("partition_id", block_id, packed_values.alias("numbers"))
        .filter(F.isnotnull("partition_id") & F.isnotnull(BLOCK))
        .repartition("partition_id", BLOCK)
        .withColumns(
            {
                name: F.col("numbers")[i]
                for i, name in enumerate(("msg_offset", "keyed", "micros", "delay"))
            }
        )
    )
    arrivals = Timeline(blocks, ("partition_id",), ("msg_offset",), F.lit(True)).scan(
        newest=previous_max("micros")
    )
    count_exprs = [
        f"""named_struct(
            'allowance_s', {threshold_s}, 'event_count', count(*),
            'delayed_count', count_if(delay > {threshold_s * MICROS_PER_SECOND}),
            'disordered_count', count_if(newest - micros > {threshold_s * MICROS_PER_SECOND}),
            'early_count', count_if(delay < -{threshold_s * MICROS_PER_SECOND}))"""
        for threshold_s in thresholds_s
    ]
    return (
        arrivals.groupBy("keyed")
        .agg(F.array(*map(F.expr, count_exprs)).alias("counts"))
        .selectExpr("if(keyed = 1, 'keyed', 'keyless') AS sender", "inline(counts)")
    )


def _battery_level(reading: str) -> Column:
    """Round a battery reading to a whole percent, or return -1 if it is missing."""
    return F.coalesce(F.rint(finite(reading)), F.lit(-1.0))


def _truncate_to_minute(text: str) -> Column:
    """Set the seconds of a valid timestamp string to 00. It is ASCII, so use much cheaper byte slicing."""
    timestamp_bytes = F.col(text).cast("binary")
    utc_offset = F.when(
        F.substring(timestamp_bytes, -6, 1).isin(b"+", b"-"),
        F.substring(timestamp_bytes, -6, 6),
    ).otherwise(b"")
    return F.concat(
        F.substring(timestamp_bytes, 1, len("YYYY-MM-DDTHH:MM:")),
        F.lit(b"00"),
        utc_offset,
    )


def _find_candidate_spans(
    rows: DataFrame, block_keys: Sequence[str], events: DataFrame
) -> DataFrame:
    """Return the `from_ms` to `to_ms` range per block that covers all samples that could match an event.

    Samples are pre-aggregated by flight and minute before the shuffle. A minute is a candidate only if
    an event in that minute has a battery level within its range. Blocks without candidates are omitted.
    """
    level = _battery_level("battery_percent")
    minute_stats = (
        rows.groupBy(*block_keys, _truncate_to_minute("ts_iso"))
        .agg(F.min("ms"), F.max("ms"), F.min(level), F.max(level))
        .toDF(*block_keys, "minute_text", "from_ms", "to_ms", "lowest", "highest")
        .withColumn("minute", F.unix_seconds(parse_timestamp("string(minute_text)")))
    )
    event_levels = events.select(
        F.unix_seconds(period_start("event_time", 60)).alias("heard_minute"),
        _battery_level("battery").alias("level"),
    ).distinct()
    return (
        minute_stats.join(
            event_levels.hint("merge"),
            F.expr("minute = heard_minute AND level BETWEEN lowest AND highest"),
            "semi",
        )
        .groupBy(*block_keys)
        .agg(F.expr("min(from_ms) AS from_ms"), F.expr("max(to_ms) AS to_ms"))
    )


def _flag_undelivered(
    samples: Timeline, archive: DataFrame, events: DataFrame
) -> Timeline:
    """Add an `unheard` flag for sendable samples outside the spans from `_find_candidate_spans`."""
    rows = select_with_elapsed_ms(archive, "ts_iso", "battery_percent")
    # Never flag samples that the spans do not apply to, such as those in blocks split by row count.
    is_checkable = F.isnotnull("flight_id") & F.isnotnull("ms")
    if samples.is_split is not None:
        time_block_id = F.when(
            samples.is_split, F.expr(f"ms DIV {BLOCK_MS}")
        ).otherwise(0)
        rows = rows.withColumn(BLOCK, time_block_id)
        is_checkable = is_checkable & (F.col(BLOCK) == time_block_id)
    # Materialise the spans to keep their aggregation out of the tasks that sort the samples.
    spans = materialise(_find_candidate_spans(rows, samples.block_keys, events))
    is_undelivered = is_checkable & F.expr(
        "reading.event_time IS NOT NULL AND (ms BETWEEN from_ms AND to_ms) IS NOT TRUE"
    )
    return samples.with_rows(
        samples.attach(spans).withColumn("unheard", is_undelivered)
    )


def _reading_runs(samples: Timeline) -> DataFrame:
    """Run-length encode each block's readings, returning the `sendable` count and `first_s` of each run.

    Runs are detected from the existing sort order. Nearly every reading is unique, so grouping by
    reading would fill task memory with hash tables. Samples flagged `unheard` are treated as equal,
    since none of them matches an event.
    """
    window = samples.in_block
    reading = F.col("reading")
    is_undelivered = F.col("unheard")

    def differs_from_lag(offset: int) -> Column:
        both_undelivered = is_undelivered & F.lag(is_undelivered, offset, False).over(
            window
        )
        return ~(
            both_undelivered | F.lag(reading, offset).over(window).eqNullSafe(reading)
        )

    run_boundaries = samples.rows.withColumns(
        {
            "place": F.row_number().over(window),
            "opens": differs_from_lag(1),
            "closes": differs_from_lag(-1),
        }
    ).filter("opens OR closes")
    run_length = F.when(F.col("closes"), 1).otherwise(
        F.lead("place").over(window) - F.col("place") + 1
    )
    return (
        run_boundaries.withColumn(
            "sendable", F.when(F.isnull("reading.event_time"), 0).otherwise(run_length)
        )
        .filter("opens")
        .selectExpr(
            "flight_id",
            "reading",
            "sendable",
            "coalesce(exact_s, ms / 1000) AS first_s",
        )
    )


def audit_replay_delivery(archive: DataFrame, messages: DataFrame) -> DataFrame:
    """Count each flight's samples that were delivered to the topic as keyless events with matching values."""
    expected_event = F.struct(
        parse_timestamp("ts_iso").alias("event_time"),
        *(finite(MEASURE_TO_LOG_COLUMN[name]).alias(name) for name in MEASURES),
    )
    events = materialise(
        decode_events(messages.filter("msg_key IS NULL"))
        .select("event_time", *MEASURES)
        .distinct()
    )
    # Shuffle the elapsed time only when it cannot be recovered from its millisecond value.
    elapsed_s = F.col("elapsed_s")
    exact_s = F.when(
        (elapsed_s == 0) | (elapsed_s != to_milliseconds("elapsed_s") / 1000), elapsed_s
    )
    samples = build_sample_timeline(archive, reading=expected_event, exact_s=exact_s)
    # Collapse undelivered runs and repeated readings (e.g. from a frozen logger) before the join shuffles them.
    readings = _reading_runs(_flag_undelivered(samples, archive, events))
    received = events.select(
        F.struct("*").alias("reading"), F.lit(True).alias("received")
    )
    return (
        readings.join(received.hint("merge"), "reading", "left")
        .groupBy("flight_id")
        .agg(
            F.expr("sum(sendable) AS sendable"),
            F.expr("sum(if(received, sendable, 0)) AS delivered"),
            F.expr(
                "min(first_s) FILTER (WHERE sendable > 0 AND received IS NULL) AS first_undelivered_s"
            ),
        )
        .withColumn(
            "status",
            F.expr(
                "CASE WHEN delivered = 0 THEN 'none' WHEN delivered = sendable THEN 'complete' ELSE 'partial' END"
            ),
        )
    )


def compute_hourly_percentiles(events: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate each measure's 5th, 50th and 95th percentiles per UTC hour, with a rank error of 1/`accuracy`."""
    hourly = events.withColumns(
        {
            "hour_start": period_start("event_time", 3_600),
            "height": valid_distance_or_null("height"),
        }
    )
    percentile_exprs = [
        f"""named_struct('measure', '{name}', 'value_count', count({name}),
            'band', percentile_approx({name}, array(0.05D, 0.5D, 0.95D), {accuracy}))"""
        for name in MEASURES
    ]
    return (
        hourly.groupBy("hour_start")
        .agg(F.array(*map(F.expr, percentile_exprs)).alias("bands"))
        .selectExpr("hour_start", "inline(bands)")
        .filter("value_count > 0")
        .selectExpr(
            "hour_start",
            "measure",
            "value_count",
            "band[0] AS p05",
            "band[1] AS p50",
            "band[2] AS p95",
        )
    )


def estimate_active_drones(events: DataFrame) -> DataFrame:
    """Estimate distinct drones per UTC day and trailing seven days, using daily HyperLogLog sketches."""
    daily = events.groupBy(utc_day("event_time").alias("sent_on")).agg(
        F.count("*").alias("event_count"),
        F.hll_sketch_agg(F.xxhash64("msg_key"), _SKETCH_BITS).alias("drones"),
    )
    return (
        daily.selectExpr("*", "explode(sequence(0, 6)) AS days_later")
        .groupBy(F.date_add("sent_on", "days_later").alias("utc_day"))
        .agg(
            F.expr("max(event_count) FILTER (WHERE days_later = 0) AS event_count"),
            F.expr(
                "max(hll_sketch_estimate(drones)) FILTER (WHERE days_later = 0) AS drones_day"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(drones)) AS drones_week"),
        )
        .filter("event_count IS NOT NULL")
    )
