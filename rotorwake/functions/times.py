"""Conversions between datetime strings, epoch values and timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

_LOCAL_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"[+-]\d\d:\d\d"


def parse_timestamp(text: str) -> Column:
    """Parse an ISO 8601 string as a timestamp, assuming UTC if it has no offset; null if it is invalid."""
    return F.expr(rf"""CASE
            WHEN {text} RLIKE r'{_LOCAL_DATETIME_PATTERN}(?:Z|{_UTC_OFFSET_PATTERN})\z' THEN try_cast({text} AS TIMESTAMP_LTZ)
            WHEN {text} RLIKE r'{_LOCAL_DATETIME_PATTERN}\z' THEN try_cast(concat({text}, 'Z') AS TIMESTAMP_LTZ)
        END""")


def utc_offset_minutes(text: str) -> Column:
    """Extract the offset from a valid timestamp string, in minutes east of UTC."""
    return F.expr(
        f"""CASE substring({text}, -6, 1) WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END
            * coalesce(60 * try_cast(substring({text}, -5, 2) AS INT) + try_cast(right({text}, 2) AS INT), 0)"""
    )


def to_epoch_seconds(timestamp: str) -> Column:
    """Convert a timestamp to fractional epoch seconds."""
    return F.expr(f"unix_micros({timestamp}) / 1e6")


def from_epoch_seconds(seconds: str) -> Column:
    """Convert epoch seconds to a timestamp, rounded to the nearest microsecond (`timestamp_seconds` truncates)."""
    whole_seconds = f"floor({seconds})"
    return F.expr(
        f"timestamp_micros({whole_seconds} * {MICROS_PER_SECOND} + bigint(rint(({seconds} - {whole_seconds}) * 1e6)))"
    )


def resolve_ambiguous_time(timestamp: str, time_zone: str) -> Column:
    """Return the earliest timestamp with the same local time in `time_zone`, resolving DST fall-back overlaps."""
    return F.to_utc_timestamp(F.from_utc_timestamp(timestamp, time_zone), time_zone)


def period_index(timestamp: str, period_s: int) -> Column:
    """Return the index of the epoch-aligned period of `period_s` seconds that contains the timestamp."""
    micros = f"unix_micros({timestamp})"
    period_micros = period_s * MICROS_PER_SECOND
    return F.expr(f"({micros} - pmod({micros}, {period_micros})) DIV {period_micros}")


def period_start(timestamp: str, period_s: int) -> Column:
    """Return the start of the period identified by `period_index`."""
    return F.timestamp_seconds(period_index(timestamp, period_s) * period_s)


def utc_day(timestamp: str) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(period_index(timestamp, SECONDS_PER_DAY).cast("int"))


def format_local_datetime(timestamp: str, offset_minutes: str) -> Column:
    """Format a timestamp as `YYYY-MM-DDTHH:MM:SS` in local time at the given UTC offset."""
    local_seconds = f"unix_seconds({timestamp}) + 60 * {offset_minutes}"
    return F.expr(
        f"replace(string(timestampadd(SECOND, {local_seconds}, TIMESTAMP_NTZ'1970-01-01')), ' ', 'T')"
    )


def format_iso_timestamp(
    timestamp: str = "current_timestamp()", offset_minutes: str = "0"
) -> Column:
    """Format a log timestamp, e.g. `2024-01-31T09:05:07-04:00`. Defaults to the current time in UTC."""
    abs_minutes = f"abs({offset_minutes})"
    offset = f"""concat(if({offset_minutes} < 0, '-', '+'),
        lpad(string({abs_minutes} DIV 60), 2, '0'), ':', lpad(string({abs_minutes} % 60), 2, '0'))"""
    return F.concat(format_local_datetime(timestamp, offset_minutes), F.expr(offset))


def format_utc_timestamp(timestamp: str) -> Column:
    """Format a timestamp in UTC with six fractional digits and no offset, e.g. `2024-01-31 09:05:07.250000`."""
    fraction = F.expr(
        f"lpad(string(pmod(unix_micros({timestamp}), {MICROS_PER_SECOND})), 6, '0')"
    )
    return F.concat(
        F.replace(format_local_datetime(timestamp, "0"), F.lit("T"), F.lit(" ")),
        F.lit("."),
        fraction,
    )


def to_milliseconds(seconds: str) -> Column:
    """Convert seconds to integer milliseconds so that differences and threshold comparisons are exact."""
    return F.expr(f"bigint(rint({seconds} * 1000))")


def has_elapsed(start_s: Column, now_s: Column, duration_s: float) -> Column:
    """Check whether at least `duration_s` has elapsed from `start_s` to `now_s`, to the nearest microsecond."""
    return F.rint((now_s - start_s) * 1e6) >= float(
        round(duration_s * MICROS_PER_SECOND)
    )
