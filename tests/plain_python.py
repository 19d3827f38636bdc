"""Python reference implementation of the decoding rules, used to verify the Spark expressions."""

import csv
import json
import re

import numpy as np

from wattmill.schemas import READING_TYPES

_ASCII_SPACE = " \t\n\v\f\r"
_INTEGER_BIT_WIDTHS = {"int": 32, "bigint": 64}


def csv_fields(line: str) -> list[str]:
    return next(csv.reader([line]))


def parse_json_children(text: str, kind: type) -> list[tuple[object, str]] | None:
    """Return each top-level key or value paired with its source text.

    Return None unless ``text`` is strict JSON of type ``kind``.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    decoder = json.JSONDecoder(parse_constant=reject_constant)
    try:
        if not isinstance(decoder.decode(text), kind):
            return None
    except ValueError:
        return None
    children, remaining = [], text.strip()[1:-1]
    while remaining := remaining.lstrip(" \t\n\r,:"):
        value, end = decoder.raw_decode(remaining)
        children.append((value, remaining[:end]))
        remaining = remaining[end:]
    return children


def decode_payload(payload: bytes | None) -> list[str | None] | None:
    try:
        children = parse_json_children((payload or b"").decode(), list)
    except UnicodeDecodeError:
        return None
    if children is None:
        return None
    return [
        value if value is None or isinstance(value, str) else text
        for value, text in children
    ]


def typed_field(text: str | None, kind: str) -> int | float | None:
    text = (text or "").strip(_ASCII_SPACE)
    if not re.fullmatch(r"[0-9A-Za-z.+-]+", text):
        return None
    try:
        if kind == "float":
            with np.errstate(over="ignore"):
                return float(np.float32(float(text)))
        number = int(text)
    except ValueError:
        return None
    return (
        number
        if -(2 ** (_INTEGER_BIT_WIDTHS[kind] - 1))
        <= number
        < 2 ** (_INTEGER_BIT_WIDTHS[kind] - 1)
        else None
    )


def parse_reading(record: list[str | None] | None) -> tuple | None:
    """Parse a record into its seven typed fields, or return None if it is invalid."""
    fields = tuple(map(typed_field, record or [], READING_TYPES.values()))
    return fields if len(fields) == len(READING_TYPES) and None not in fields else None


def message_reading(payload: bytes | None) -> tuple | None:
    return parse_reading(decode_payload(payload))
