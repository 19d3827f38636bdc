"""Encode, decode and parse records: raw readings from any source, as arrays of string fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattmill.functions.json_text import json_array_fields
from wattmill.schemas import READING_TYPES

# Valid field formats. Spark's casts are more lenient, accepting "1f", hexadecimal floats and
# surrounding control characters, for example.
_INTEGER_PATTERN = r"\A\s*+[+-]?+\d++\s*+\z"
_FLOAT_PATTERN = r"\A\s*+[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|(?i:nan|infinity|inf))\s*+\z"

# Index n holds the smallest non-negative integer with n digits.
_MIN_VALUE_BY_DIGIT_COUNT = (
    f"array(0, 0, {', '.join(str(10**n) for n in range(1, 19))})"
)


def encode_payload(record: Column) -> Column:
    """Encode a record as a binary message payload: a UTF-8 JSON array of strings."""
    return F.to_json(record).cast("binary")


def decode_payload(payload: Column) -> Column:
    """Decode a message payload into a record, or null if it is not a valid UTF-8 JSON array."""
    return json_array_fields(payload.cast("string"))


def parse_reading_fields(record: Column) -> dict[str, Column]:
    """Parse the seven reading fields of ``record``; missing or malformed fields become null."""
    fields = enumerate(READING_TYPES.items())
    return {
        name: _parse_field(F.get(record, i), data_type)
        for i, (name, data_type) in fields
    }


def _parse_field(text: Column, data_type: str) -> Column:
    return (
        _parse_float(text) if data_type == "float" else _parse_integer(text, data_type)
    )


def _parse_integer(text: Column, data_type: str) -> Column:
    # Failed casts are slow, so use comparisons to rule out empty strings, alphabetic text and int
    # overflow first.
    number = F.when((text > "") & (text < ":"), text.try_cast("bigint"))
    in_range = (
        number.between(-(2**31), 2**31 - 1) if data_type == "int" else F.lit(True)
    )
    # Fast path: nearly every field is just the number's digits, so it can skip the slower regex.
    only_digits = number >= F.get(
        F.expr(_MIN_VALUE_BY_DIGIT_COUNT), F.octet_length(text)
    )
    return F.when(
        (only_digits | text.rlike(_INTEGER_PATTERN)) & in_range, number.cast(data_type)
    )


def _parse_float(text: Column) -> Column:
    # A signed NaN is the only input that matches the pattern but fails the cast.
    return F.when(
        text.rlike(_FLOAT_PATTERN),
        F.coalesce(text.try_cast("float"), F.lit("NaN").cast("float")),
    )
