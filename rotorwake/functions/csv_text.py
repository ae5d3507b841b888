"""Column expressions for parsing and formatting CSV lines, cells and numbers.

Spark's CSV reader maps all files in a scan to a single header by position and exposes neither record
numbers nor raw lines. The logs need per-file headers, record numbers and raw lines, so they are parsed here.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

_QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+"'
_CELL_PATTERN = rf",({_QUOTED_CELL_PATTERN}(?=,|\z)|[^,]*+)"
_DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_NUMERIC_CELL_PATTERN = rf'\A("?+) *+{_DECIMAL_PATTERN} *+\1\z'


def split_lines(body: str) -> Column:
    """Split text into non-empty lines, stripping the byte order mark and line endings."""
    text = f"if(startswith({body}, '{BYTE_ORDER_MARK}'), substring({body}, 2), {body})"
    return F.expr(rf"array_remove(split(replace({text}, '\r\n', '\n'), '\n'), '')")


def _split_cells_sql(line: str) -> str:
    return f"""if(contains({line}, '"'), regexp_extract_all(concat(',', {line}), r'{_CELL_PATTERN}', 1), split({line}, ','))"""


def _unquote_cell_sql(cell: str) -> str:
    return rf"""if(startswith({cell}, '"') AND {cell} RLIKE r'\A{_QUOTED_CELL_PATTERN}\z',
        replace(substring({cell}, 2, length({cell}) - 2), '""', '"'), {cell})"""


def split_cells(line: str) -> Column:
    """Split a line into cells, keeping quotes. Quotes around a whole cell escape commas; others are literal."""
    return F.expr(_split_cells_sql(line))


def unquote_cell(cell: str) -> Column:
    """Strip the enclosing quotes from a quoted cell and unescape its doubled quotes."""
    return F.expr(_unquote_cell_sql(cell))


def parse_header(line: str) -> Column:
    """Parse a header line into an ordered array of column names."""
    return F.expr(
        f"transform({_split_cells_sql(line)}, cell -> {_unquote_cell_sql('cell')})"
    )


def parse_number(cell: str) -> Column:
    """Parse a decimal cell as a double, else null. A plain cast would also accept `1d`, `0x1p3` and `nan`."""
    return F.expr(
        f"""CASE WHEN {cell} RLIKE r'{_NUMERIC_CELL_PATTERN}' THEN double(replace({cell}, '"')) END"""
    )


def to_csv_line(columns: Sequence[str]) -> Column:
    """Serialise columns as one CSV line, writing nulls as empty cells and preserving whitespace."""
    options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    return F.to_csv(F.struct(*columns), options)
