"""Parse CSV files into records, mapping cells to columns using each file's own header.

Files are first split into *pages*: rows with the file's `header_line`, an array `lines` of consecutive
records and `records_before`, the number of records on earlier pages. A typical file, even an empty
one, is a single page with `is_whole` set; a very large file spans multiple pages.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorwake.functions.csv_text import (
    parse_header,
    parse_number,
    unquote_cell,
    split_cells,
    split_lines,
)
from rotorwake.functions.evaluation import eval_once, with_columns_eval_once
from rotorwake.functions.readings import finite_sql

_LINES_PER_PAGE = 2_000

# Output column -> accepted header names, in order of preference.
ColumnBindings = Mapping[str, Sequence[str]]


def identity_bindings(names: Sequence[str]) -> dict[str, tuple[str, ...]]:
    """Bind each output column to the header column of the same name."""
    return {name: (name,) for name in names}


def to_pages(files: DataFrame) -> DataFrame:
    """Convert each file to one page, replacing `body` with the page columns and keeping all others."""
    passthrough_cols = [name for name in files.columns if name != "body"]
    return files.select(
        *passthrough_cols, eval_once(split_lines("coalesce(body, '')")).alias("lines")
    ).selectExpr(
        *passthrough_cols,
        "get(lines, 0) AS header_line",
        "slice(lines, 2, size(lines)) AS lines",
        "0L AS records_before",
        "true AS is_whole",
    )


def split_pages(pages: DataFrame) -> DataFrame:
    """Split pages to at most `_LINES_PER_PAGE` records each so they can be processed in parallel."""
    offsets_sql = f"sequence(0, greatest(size(lines) - 1, 0), {_LINES_PER_PAGE})"
    page_sql = f"struct(slice(lines, start + 1, {_LINES_PER_PAGE}) AS lines, records_before + start AS records_before)"
    passthrough_cols = [
        name
        for name in pages.columns
        if name not in ("lines", "records_before", "is_whole")
    ]
    is_whole_sql = f"is_whole AND size(lines) <= {_LINES_PER_PAGE} AS is_whole"
    return pages.selectExpr(
        *passthrough_cols,
        is_whole_sql,
        f"inline_outer(transform({offsets_sql}, start -> {page_sql}))",
    )


def _with_chunk_lines(chunks: DataFrame) -> DataFrame:
    # Prepend a newline to later chunks so that a mid-file byte order mark is treated as ordinary text.
    lines = split_lines(r"concat(if(start = 0, '', '\n'), coalesce(body, ''))")
    return chunks.withColumn("lines", eval_once(lines)).drop("body")


def index_chunks(chunks: DataFrame) -> DataFrame:
    """Add `header_line` and `lines_before` to file chunks, each a `body` of whole lines at byte offset `start`.

    Keep only chunks that contain records, or the first chunk of a file with none. `body` is dropped.
    """
    running_window = Window.partitionBy("file_path").orderBy("start")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    index_cols = {
        "header_line": F.first("first_line", ignorenulls=True).over(file_window),
        "lines_before": F.sum("line_count").over(running_window) - F.col("line_count"),
        "file_lines": F.sum("line_count").over(file_window),
    }
    return (
        _with_chunk_lines(chunks)
        .withColumns({"line_count": F.size("lines"), "first_line": F.get("lines", 0)})
        .drop("lines")
        .withColumns(index_cols)
        .filter(
            "if(file_lines > 1, lines_before + line_count > greatest(lines_before, 1), start = 0)"
        )
        .drop("line_count", "first_line", "file_lines")
    )


def chunks_to_pages(indexed_chunks: DataFrame) -> DataFrame:
    """Convert each chunk from `index_chunks` to one page. The caller must add `body` back first."""
    page_cols = {
        "lines": F.expr("if(lines_before = 0, slice(lines, 2, size(lines)), lines)"),
        "records_before": F.expr("greatest(lines_before - 1, 0)"),
        "is_whole": F.lit(False),
    }
    return _with_chunk_lines(indexed_chunks).withColumns(page_cols).drop("lines_before")


def header_names() -> Column:
    """Return the column names in a page's header, in order."""
    return parse_header("header_line")


def is_first_page() -> Column:
    """Return a predicate that matches exactly one page per file, its first."""
    return F.col("records_before") == 0


def _resolve_cell_indexes(bindings: ColumnBindings) -> Column:
    """Resolve each binding to its cell index in `header`, or null if no name matches."""

    def find_index(aliases: Column) -> Column:
        matched_name = F.get(F.array_intersect(aliases, "header"), 0)
        return F.array_position("header", matched_name).cast("int") - 1

    return F.transform(
        F.lit([list(aliases) for aliases in bindings.values()]).cast(
            "array<array<string>>"
        ),
        find_index,
    )


def to_lines(pages: DataFrame) -> DataFrame:
    """Explode pages into one unparsed row per record, with `record_no`, the raw `line` and the page columns."""
    passthrough_cols = [name for name in pages.columns if name != "lines"]
    return (
        pages.select(
            *passthrough_cols, F.posexplode_outer("lines").alias("line_index", "line")
        )
        .filter("line IS NOT NULL")
        .selectExpr(
            *passthrough_cols, "records_before + line_index + 1 AS record_no", "line"
        )
    )


def to_records(
    pages: DataFrame, text: ColumnBindings, numbers: ColumnBindings
) -> DataFrame:
    """Parse pages into one row per record, with `text` columns as strings and `numbers` columns as doubles.

    Empty cells, missing cells and invalid numbers become null. Each record also has `record_no`,
    its raw `line`, its `cells`, the `header` names and the page columns. Headers are resolved
    once per page, and no shuffle is needed.
    """
    resolved_df = pages.withColumn("header", header_names()).withColumn(
        "cell_at", _resolve_cell_indexes({**text, **numbers})
    )
    records_df = to_lines(resolved_df).withColumn(
        "cells", eval_once(split_cells("line"))
    )
    cell_exprs = {
        name: f"get(cells, cell_at[{index}])"
        for index, name in enumerate([*text, *numbers])
    }
    parsed_cols = {
        name: unquote_cell(cell) if name in text else parse_number(cell)
        for name, cell in cell_exprs.items()
    }
    return with_columns_eval_once(records_df, parsed_cols).selectExpr(
        *(name for name in pages.columns if name != "lines"),
        "record_no",
        "header",
        "line",
        "cells",
        *(f"nullif({name}, '') AS {name}" for name in text),
        *(f"{finite_sql(name)} AS {name}" for name in numbers),
    )
