"""Column expressions for parsing and serialising JSON."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT_RECORD_FIELD = "_rejected"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD,
}
_END_KEY = "_end_of_text"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Hex codes for every token in a JSON number list except digits and `E`. Packing and unpacking both use this order.
_TOKEN_TO_HEX = {
    "null": "ED",
    "E-": "EE",
    ".0,-": "A",
    ".0,": "B",
    ",-": "C",
    ".": "D",
    ",": "F",
}


def to_json_object(fields: Sequence[Column | str]) -> Column:
    """Serialise fields as a compact JSON object, preserving field order and including nulls."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def to_json_values(*values: Column | str) -> Column:
    """Serialise strings, numbers or nulls as comma-separated values, formatted as in `to_json_object`."""
    return F.btrim(F.to_json(F.array(*values)), F.lit("[]"))


def to_json_object_raw(json_fields: Mapping[str, Column]) -> Column:
    """Build a JSON object from already serialised values. Keys must not require escaping."""
    parts = [
        part
        for key, value in json_fields.items()
        for part in (F.lit(","), F.lit(f'"{key}":'), value)
    ]
    return F.concat(F.lit("{"), *parts[1:], F.lit("}"))


def pack_numbers(numbers: Sequence[Column]) -> Column:
    """Pack the JSON text of finite or null doubles into binary, typically less than half the size."""
    text = F.concat(F.lit(","), to_json_values(*numbers), F.lit(","))
    for token, hex_code in _TOKEN_TO_HEX.items():
        text = F.replace(text, F.lit(token), F.lit(hex_code))
    return F.unhex(text)


def unpack_numbers(packed: str, count: int) -> Column:
    """Decode `pack_numbers` output into an array with the exact JSON text of its `count` numbers."""
    text = F.hex(F.expr(packed))
    for token, hex_code in _TOKEN_TO_HEX.items():
        text = F.replace(text, F.lit(hex_code), F.lit(token))
    # Skip the first element, which is either empty or the zero that pads an odd-length hex string.
    return F.slice(F.split(text, ","), 2, count)


def parse_flat_numbers(text: str, keys: Sequence[str]) -> Column:
    """Parse a flat JSON object of numbers into a struct of doubles plus `CORRUPT_RECORD_FIELD` (fast path).

    The result is valid only if it is non-null and `CORRUPT_RECORD_FIELD` is null. `from_json` ignores
    content after the first object and accepts `+INF`, so input that might contain either is skipped.
    """
    is_fast_path = F.expr(
        f"""startswith({text}, '{{') AND octet_length(substring_index({text}, '}}', 1)) = octet_length({text}) - 1
            AND NOT contains({text}, 'I')"""
    )
    schema = (
        ", ".join(f"{key} DOUBLE" for key in keys) + f", {CORRUPT_RECORD_FIELD} STRING"
    )
    return F.when(is_fast_path, F.from_json(text, schema, _STRICT_JSON_OPTIONS))


def _is_single_json_object(text: str) -> Column:
    """Check whether the text is exactly one JSON object. `NaN` and `Infinity` are the only extensions allowed.

    The text is parsed as the first element of an array, followed by an end marker. The array only
    parses as expected if the text is a single complete value.
    """
    array_json = F.concat(F.lit("["), F.col(text), F.lit(f',{{"{_END_KEY}":"end"}}]'))
    parsed_markers = F.from_json(
        array_json, f"ARRAY<STRUCT<{_END_KEY}: STRING>>", _STRICT_JSON_OPTIONS
    )
    expected_markers = F.expr(
        f"array(named_struct('{_END_KEY}', string(NULL)), named_struct('{_END_KEY}', 'end'))"
    )
    has_unsupported_infinity = F.regexp_replace(text, _JSON_STRING_PATTERN, "").rlike(
        r"INF|\+Infinity"
    )
    return (parsed_markers == expected_markers) & ~has_unsupported_infinity


def parse_json_object(text: str, keys: Sequence[str]) -> Column:
    """Parse `keys` into a struct for `parse_json_number` (slow path); null unless the text is a single object.

    Values are returned as strings, so quoted values are first replaced with `true` to stop them parsing as numbers.
    """
    masked_json = F.regexp_replace(
        text,
        rf'\G((?:[^"]++|{_JSON_STRING_PATTERN}\s*+:)*+){_JSON_STRING_PATTERN}',
        "$1true",
    )
    return F.when(
        _is_single_json_object(text),
        F.from_json(
            masked_json,
            ", ".join(f"{key} STRING" for key in keys),
            _STRICT_JSON_OPTIONS,
        ),
    )


def parse_json_number(value: str) -> Column:
    """Cast a value from `parse_json_object` to a double: null if missing or null, NaN if non-numeric."""
    return F.expr(
        f"if({value} IS NULL, NULL, coalesce(try_cast({value} AS DOUBLE), double('nan')))"
    )
