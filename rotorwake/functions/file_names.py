"""Column expressions for file naming conventions. Path metadata is read from the `file_path` column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rotorwake.functions.times import format_local_datetime

# Logs are named flight_YYYYmmdd_HHMMSS.csv, captures capture_*.csv, and window data files part-*.csv.
LOG_PREFIX = "flight_"
CAPTURE_PREFIX = "capture_"
WINDOW_FILE_PREFIX = "part-"
CSV_SUFFIX = ".csv"

_TIMESTAMPED_LOG_PATTERN = rf"\A{LOG_PREFIX}((?!0000)\d{{4}})(\d\d)(\d\d)_(?:[01]\d|2[0-3])[0-5]\d[0-5]\d\.csv\z"


def file_name(parent_levels: int = 0) -> Column:
    """Return the file name, prefixed with its last `parent_levels` parent folders."""
    return F.substring_index("file_path", "/", -1 - parent_levels)


def folder_name() -> Column:
    """Return the parent folder path, or an empty string if the path has no slash."""
    return F.regexp_extract("file_path", r"(?s)\A(.*)/", 1)


def is_csv() -> Column:
    """Check whether the file name ends in `.csv`. All file name checks in this module are case-sensitive."""
    return F.col("file_path").endswith(CSV_SUFFIX)


def is_log() -> Column:
    """Check whether the file name matches `flight_*.csv`."""
    return is_csv() & file_name().startswith(LOG_PREFIX)


def is_window_file() -> Column:
    """Check whether the file name matches `part-*.csv`, which excludes markers, checksums and ad hoc files."""
    return is_csv() & file_name().startswith(WINDOW_FILE_PREFIX)


def flight_id() -> Column:
    """Return a log's flight id: its file name without the extension."""
    return F.left(file_name(), F.length(file_name()) - len(CSV_SUFFIX))


def flight_date() -> Column:
    """Extract the date from a log's file name; null unless the name contains a valid date and time."""
    date_text = F.regexp_replace(file_name(), _TIMESTAMPED_LOG_PATTERN, "$1-$2-$3")
    return F.when(
        file_name().rlike(_TIMESTAMPED_LOG_PATTERN), date_text.try_cast("date")
    )


def flight_id_from_timestamp(timestamp: str, offset_minutes: str) -> Column:
    """Build a flight id from the local time at which its log was opened."""
    return F.concat(
        F.lit(LOG_PREFIX),
        F.translate(format_local_datetime(timestamp, offset_minutes), "T-:", "_"),
    )
