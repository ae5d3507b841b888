"""Convert events to records for capture files: replayable CSV files, one per sender and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwake.functions.file_names import CAPTURE_PREFIX, CSV_SUFFIX
from rotorwake.functions.times import period_index, utc_day, format_utc_timestamp
from rotorwake.operators.events import ARRIVAL_ORDER
from rotorwake.operators.timeline import Timeline, row_no
from rotorwake.schemas import MEASURES
from rotorwake.storage import materialise

_RECORD_ORDER = ("event_time", *ARRIVAL_ORDER)
_BLOCK_S = 60

# A key may contain any character, so its hash identifies the sender; the prefix is only for readability.
_SENDER_ID_SQL = r"""coalesce(
    concat(regexp_extract(msg_key, r'\A[\w-]{0,40}', 0), '_', left(sha2(msg_key, 256), 32)), 'keyless')"""
_CAPTURE_PATH_SQL = f"concat(utc_day, '/{CAPTURE_PREFIX}', utc_day, '_', {_SENDER_ID_SQL}, '{CSV_SUFFIX}')"


def build_capture_records(events: DataFrame) -> DataFrame:
    """Return each event with its capture file `name`, `record_no` (by event time, then arrival) and `time_text`."""
    with_day_df = events.select(
        "msg_key", utc_day("event_time").alias("utc_day"), *_RECORD_ORDER, *MEASURES
    )
    with_path_df = materialise(
        with_day_df.withColumn("name", F.expr(_CAPTURE_PATH_SQL))
    )
    numbered_df = Timeline.of(
        with_path_df, "name", _RECORD_ORDER, period_index("event_time", _BLOCK_S)
    ).scan(record_no=row_no())
    time_text = format_utc_timestamp("event_time").alias("time_text")
    return numbered_df.select(
        "name", "msg_key", "utc_day", "record_no", time_text, *MEASURES
    )
