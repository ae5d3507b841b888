"""Parsing, validation and inventory of CSV flight logs across all schema versions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwake.functions import file_names
from rotorwake.functions.evaluation import eval_once
from rotorwake.functions.readings import all_finite
from rotorwake.functions.times import parse_timestamp
from rotorwake.operators.csv_records import (
    identity_bindings,
    header_names,
    is_first_page,
    to_lines,
    to_records,
)
from rotorwake.operators.skew import join_lookup
from rotorwake.schemas import (
    LOG_COLUMNS,
    NUMERIC_COLUMNS,
    SUMMARY_INPUTS,
    STRING_COLUMNS,
)
from rotorwake.storage import materialise

# The header column that identifies each schema version, newest first. Headers with no marker are version 1.
SCHEMA_VERSION_MARKERS = {"color_front": 5, "rel_x": 4, "front_range": 3, "colors": 2}

# Maps current column names to the names used by older loggers.
LEGACY_COLUMN_NAMES = {"front_range_cm": ("front_range",)}

HARMONISED_COLUMNS = (
    "file_path",
    "record_no",
    "flight_id",
    "schema_version",
    *LOG_COLUMNS,
)

_COLOR_PAIR_PATTERN = r"\A\['([^']*)', '([^']*)'\]\z"
_FILE_NAME_SALT_BUCKETS = 1024


def _numeric_column_bindings(columns: Sequence[str]) -> dict[str, tuple[str, ...]]:
    return {name: (name, *LEGACY_COLUMN_NAMES.get(name, ())) for name in columns}


def parse_numeric_columns(pages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse only the given numeric columns of each record."""
    return to_records(pages, {}, _numeric_column_bindings(columns)).select(*columns)


def _parse_color(name: str, group_index: int) -> Column:
    """Parse a floor colour. Older loggers wrote both colours in one field, e.g. `['red', 'light blue']`."""
    return F.expr(
        f"""if(array_contains(header, 'colors') AND NOT array_contains(header, 'color_front'),
            nullif(regexp_extract(colors, r"{_COLOR_PAIR_PATTERN}", {group_index}), ''), {name})"""
    )


def parse_log_records(pages: DataFrame) -> DataFrame:
    """Parse each record into `flight_id`, `schema_version` and the 22 log columns, retaining the raw data."""
    version_cases_sql = " ".join(
        f"WHEN array_contains(header, '{marker}') THEN {version}"
        for marker, version in SCHEMA_VERSION_MARKERS.items()
    )
    versioned_pages = (
        pages.withColumns(
            {"flight_id": file_names.flight_id(), "header": header_names()}
        )
        .withColumn("schema_version", F.expr(f"CASE {version_cases_sql} ELSE 1 END"))
        .drop("header")
    )
    records = to_records(
        versioned_pages,
        identity_bindings((*STRING_COLUMNS, "colors")),
        _numeric_column_bindings(NUMERIC_COLUMNS),
    )
    return records.withColumns(
        {
            "color_front": _parse_color("color_front", 1),
            "color_back": _parse_color("color_back", 2),
        }
    )


def harmonise(pages: DataFrame) -> DataFrame:
    """Map records of any schema version to the current schema, without dropping or repairing any."""
    return parse_log_records(pages).select(*HARMONISED_COLUMNS)


def _split_duplicate_lines(single_page_files: DataFrame) -> DataFrame:
    """Move duplicate lines to a second page flagged `is_repeat`. Null placeholders preserve line positions."""
    sorted_lines_sql = "sort_array(transform(lines, (line, i) -> struct(line, i)))"
    duplicate_flag_sql = "(entry, j) -> struct(entry.i, entry.line <=> get(sorted, j - 1).line AS repeats)"
    page_sql = "struct(zip_with(lines, flags, (line, flag) -> if(flag = is_repeat, line, NULL)) AS lines, is_repeat)"
    page_pair_sql = f"transform(array(false, true), is_repeat -> {page_sql})"
    return (
        single_page_files.withColumn(
            "sorted",
            eval_once(
                F.expr(
                    f"if(size(array_distinct(lines)) < size(lines), {sorted_lines_sql}, NULL)"
                )
            ),
        )
        .withColumn(
            "flags",
            eval_once(
                F.expr(f"sort_array(transform(sorted, {duplicate_flag_sql})).repeats")
            ),
        )
        .selectExpr(
            *single_page_files.drop("lines").columns,
            f"inline(if(flags IS NULL, array(struct(lines, false AS is_repeat)), {page_pair_sql}))",
        )
    )


def _find_duplicate_lines(multi_page_files: DataFrame) -> DataFrame:
    """Return each file's duplicated lines (usually few), with their first record number as `first_no`."""
    return (
        to_lines(multi_page_files)
        .groupBy("file_path", "line")
        .agg(F.min("record_no").alias("first_no"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )


def _parse_with_width_check(pages: DataFrame, *extra_columns: str) -> DataFrame:
    wrong_width = eval_once(F.size("cells") != F.size("header")).alias("wrong_width")
    return parse_log_records(pages).select(
        *HARMONISED_COLUMNS, *extra_columns, "line", "header_line", wrong_width
    )


def validate(pages: DataFrame) -> DataFrame:
    """Return harmonised records, with `reason` (the first failed check) and `raw_line` set for invalid ones.

    Single-page files are checked for duplicates within the page. Only multi-page files need a join.
    """
    reason = (
        F.when(F.expr("line = header_line"), "repeated_header")
        .when(F.col("wrong_width"), "cell_count")
        .when(parse_timestamp("ts_iso").isNull(), "bad_time")
        .when(F.isnull("elapsed_s"), "bad_elapsed")
        .when(~all_finite(SUMMARY_INPUTS), "missing_measure")
        .when(F.col("is_repeat"), "repeated_record")
    )
    single_page_records = _parse_with_width_check(
        _split_duplicate_lines(pages.filter("is_whole")), "is_repeat"
    )
    multi_page_files = pages.filter("NOT is_whole")
    multi_page_records = join_lookup(
        _parse_with_width_check(multi_page_files),
        _find_duplicate_lines(multi_page_files),
        ["file_path", "line"],
        "left",
    )
    records = single_page_records.unionByName(
        multi_page_records.withColumn("is_repeat", F.expr("record_no > first_no")).drop(
            "first_no"
        )
    )
    validated_df = records.withColumn("reason", reason)
    return validated_df.selectExpr(
        *HARMONISED_COLUMNS, "reason", "if(reason IS NULL, NULL, line) AS raw_line"
    )


def get_latest_samples(pages: DataFrame) -> DataFrame:
    """Deduplicate to one archive row per flight and elapsed time, keeping the last record of the latest file."""
    value_columns = [name for name in LOG_COLUMNS if name != "elapsed_s"]
    latest_record = F.max_by(
        F.struct(*value_columns), F.struct("modified_at", "file_path", "record_no")
    )
    return (
        parse_log_records(pages)
        .filter("elapsed_s IS NOT NULL")
        .groupBy("flight_id", "elapsed_s")
        .agg(latest_record.alias("newest"))
        .select(
            "flight_id",
            *(
                name if name == "elapsed_s" else f"newest.{name}"
                for name in LOG_COLUMNS
            ),
        )
    )


def get_latest_files(files: DataFrame, folder_depth: int = 0) -> DataFrame:
    """Return the most recently modified readable file per `file_name`, with the number of readable `copies`.

    Unreadable files (null `size_bytes`) never supersede another file and are kept as separate rows.
    Only paths and timestamps are shuffled, and the lookup contains only duplicated file names.
    """
    named_files = files.withColumn("file_name", file_names.file_name(folder_depth))
    version = F.struct("modified_at", "file_path")
    duplicate_names = (
        named_files.filter("size_bytes IS NOT NULL")
        .groupBy("file_name")
        .agg(F.max(version).alias("newest"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    should_keep = (
        F.isnull("size_bytes") | F.isnull("newest") | (version == F.col("newest"))
    )
    return (
        join_lookup(named_files, duplicate_names, ["file_name"], "left")
        .filter(should_keep)
        .drop("newest")
        .fillna({"copies": 1})
    )


def header_variants(pages: DataFrame) -> DataFrame:
    """Summarise each distinct header line: file and record counts, and differences from the current schema."""
    file_name = file_names.file_name()
    expected_columns = F.lit(list(LOG_COLUMNS))
    variants = (
        pages.filter("header_line IS NOT NULL")
        .groupBy("header_line")
        .agg(
            F.count_if(is_first_page()).alias("file_count"),
            F.sum(F.size("lines")).alias("record_count"),
            F.min(file_name).alias("first_file"),
            F.max(file_name).alias("last_file"),
        )
        .withColumn("header", header_names())
    )
    extra_columns = F.filter(
        "header", lambda name: (name != "") & ~F.array_contains(expected_columns, name)
    )
    return variants.select(
        "header_line",
        F.size("header").alias("column_count"),
        "file_count",
        "record_count",
        "first_file",
        "last_file",
        F.array_join(F.array_except(expected_columns, "header"), ",").alias(
            "absent_columns"
        ),
        F.array_join(extra_columns, ",").alias("extra_columns"),
    )


def build_file_inventory(pages: DataFrame) -> DataFrame:
    """List each file with its kind, flight, size, record count, status and the number of files with that name."""
    is_log = file_names.is_log()
    is_csv = file_names.is_csv()
    files = pages.groupBy("file_path").agg(
        F.expr("max(size_bytes) AS size_bytes"),
        F.expr("sum(size(lines)) + least(count(header_line), 1) AS line_count"),
    )
    # Salt the join key to avoid skew: one name, such as a marker file's, may occur in every folder.
    file_stats = materialise(
        files.select(
            "file_path",
            file_names.file_name().alias("file_name"),
            F.pmod(F.xxhash64("file_path"), F.lit(_FILE_NAME_SALT_BUCKETS)).alias(
                "salt"
            ),
            "size_bytes",
            F.expr("if(size_bytes IS NULL, NULL, line_count) AS line_count"),
        )
    )
    name_counts = (
        file_stats.groupBy("file_name")
        .agg(F.count("*").alias("copies"), F.collect_set("salt").alias("salts"))
        .select("file_name", "copies", F.explode("salts").alias("salt"))
    )
    line_count = F.col("line_count")
    status = (
        F.when(line_count.isNull(), "unreadable")
        .when(~is_csv, "ignored")
        .when(line_count == 0, "empty")
        .when(line_count == 1, "header_only")
        .otherwise("ok")
    )
    return file_stats.join(
        name_counts.hint("shuffle_hash"), ["file_name", "salt"]
    ).select(
        "file_path",
        F.when(is_log, "log")
        .when(is_csv, "other_csv")
        .otherwise("other")
        .alias("file_kind"),
        F.when(is_log, file_names.flight_id()).alias("flight_id"),
        file_names.flight_date().alias("flight_date"),
        "size_bytes",
        F.when(
            is_csv & line_count.isNotNull(), F.greatest(line_count - 1, F.lit(0))
        ).alias("record_count"),
        status.alias("status"),
        "copies",
    )
