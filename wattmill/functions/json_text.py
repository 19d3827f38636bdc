"""Parse strict JSON (RFC 8259), preserving the raw text of non-string values.

``from_json`` alone is not enough: it ignores text after the first value and normalises numbers, so
``1.50`` becomes ``1.5``. It is used here only to validate syntax and decode strings. Value
boundaries are found by regex for shallow JSON, the common case, and otherwise by tokenising and
tracking the nesting depth, which handles arbitrarily deep input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattmill.functions.arrays import evaluate_once, cumulative_sums

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
}

# All quantifiers are possessive, so matching takes linear time and constant stack space.
STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_WHITESPACE_PATTERN = r"[ \t\n\r]*+"
_VALID_STRINGS_PATTERN = (
    r'\A(?:[^"]++|"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+")*+\z'
)
_TOKEN_PATTERN = rf"{STRING_PATTERN}|[\[\]{{}},:]|[^\"\[\]{{}},:]++"
# Safe as a delimiter: strict JSON cannot contain this character unescaped, even in a string.
_SPLIT_DELIMITER = "\x01"


def _build_container_pattern(depth: int) -> str:
    nested = f"|{_build_container_pattern(depth - 1)}" if depth > 1 else ""
    return rf'[\[{{](?:{STRING_PATTERN}|[^"\[\]{{}}]++{nested})*+[\]}}]'


_SHALLOW_CONTAINER_PATTERN = _build_container_pattern(4)
_VALUE_PATTERN = rf"({STRING_PATTERN}|[\w.+-]++|{_SHALLOW_CONTAINER_PATTERN})"
_ELEMENT_PATTERN = rf"[\[,]{_WHITESPACE_PATTERN}{_VALUE_PATTERN}"
_KEY_OR_VALUE_PATTERN = rf"[{{,:]{_WHITESPACE_PATTERN}{_VALUE_PATTERN}"
_SHALLOW_DOCUMENT_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}{_SHALLOW_CONTAINER_PATTERN}{_WHITESPACE_PATTERN}\z"
)

# Fast path: nearly all arrays contain only plain numbers and can be split without a JSON parser.
# These are the common formats, as (quote, separator) pairs.
_NUMERIC_ARRAY_FORMATS = (('"', ", "), ('"', ","), ("", ","))
_QUOTED_NUMBER_PATTERN = r"[\--9]*"
_UNQUOTED_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?"


def json_array_fields(text: Column) -> Column:
    """Return the elements of ``text``, or null unless it is valid UTF-8 and exactly one JSON array.

    Strings are decoded, nulls stay null, and all other values are returned as raw JSON text.
    """

    def decode_elements(elements: Column) -> Column:
        return F.zip_with(
            decode_json_strings(elements),
            elements,
            lambda decoded, raw: F.coalesce(decoded, F.when(raw != "null", raw)),
        )

    fast_paths = (
        _split_numeric_array(text, quote, separator)
        for quote, separator in _NUMERIC_ARRAY_FORMATS
    )
    return F.coalesce(
        *fast_paths, evaluate_once(json_array_elements(text), decode_elements)
    )


def json_array_elements(text: Column) -> Column:
    """Return the raw JSON of each element, or null unless ``text`` is exactly one JSON array."""
    return F.when(
        F.is_valid_utf8(text), _extract_children(text, r"\[", _ELEMENT_PATTERN)
    )


def json_object_members(text: Column) -> Column:
    """Return the members of ``text``, or null unless it is exactly one JSON object.

    Each member is a struct of the decoded ``name`` and the value's raw JSON ``text``. Source order
    and duplicate names are preserved.
    """

    def zip_members(children: Column) -> Column:
        names = decode_json_strings(F.filter(children, lambda _, i: i % 2 == 0))
        values = F.filter(children, lambda _, i: i % 2 == 1)
        return F.arrays_zip(names, values).cast(
            "array<struct<name: string, text: string>>"
        )

    return evaluate_once(
        _extract_children(text, r"\{", _KEY_OR_VALUE_PATTERN), zip_members
    )


def get_last_member(members: Column, name: str) -> Column:
    """Return the raw JSON of the last ``json_object_members`` entry named ``name``, or null."""
    matches = F.filter(members, lambda member: member["name"] == name)
    return F.try_element_at(matches, F.lit(-1))["text"]


def decode_json_strings(values: Column) -> Column:
    """Decode the strings in an array of raw JSON values; non-string values become null."""
    strings = F.transform(values, lambda value: F.when(value.startswith('"'), value))
    json_array = F.concat(F.lit("["), F.array_join(strings, ",", "null"), F.lit("]"))
    return F.from_json(json_array, "array<string>", STRICT_JSON_OPTIONS)


def to_json_with_nulls(value: Column) -> Column:
    """Serialise a struct to JSON, including its null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def _extract_children(text: Column, opening_pattern: str, child_pattern: str) -> Column:
    """Return the raw top-level children of a single JSON array or object, or null if invalid."""
    children = F.when(
        text.rlike(_SHALLOW_DOCUMENT_PATTERN),
        F.regexp_extract_all(text, F.lit(child_pattern), 1),
    ).otherwise(evaluate_once(_tokens(text), _extract_children_from_tokens))
    return F.when(
        text.rlike(rf"\A{_WHITESPACE_PATTERN}{opening_pattern}")
        & _is_valid_json_syntax(text),
        children,
    )


def _is_valid_json_syntax(text: Column) -> Column:
    """Validate JSON syntax by wrapping ``text`` in a field that the parser skips.

    Skipping a value, unlike copying it, has no nesting depth limit.
    """
    masked_text = F.regexp_replace(text, STRING_PATTERN, '""')
    wrapped = F.concat(F.lit('{"skipped":'), masked_text, F.lit(',"reached":true}'))
    parsed = F.from_json(wrapped, "reached boolean", STRICT_JSON_OPTIONS)
    return text.rlike(_VALID_STRINGS_PATTERN) & parsed["reached"]


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(_trim_whitespace(text), F.lit(_TOKEN_PATTERN), 0)


def _extract_children_from_tokens(tokens: Column) -> Column:
    def get_depth_delta(token: Column) -> Column:
        return (
            F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )

    def mark_top_level_separator(token: Column, depth: Column) -> Column:
        return F.when((depth == 1) & token.isin(",", ":"), _SPLIT_DELIMITER).otherwise(
            token
        )

    def split_children(depths: Column) -> Column:
        inner_tokens = F.slice(
            F.zip_with(tokens, depths, mark_top_level_separator),
            2,
            F.array_size(tokens) - 2,
        )
        children = F.transform(
            F.split(F.array_join(inner_tokens, ""), _SPLIT_DELIMITER), _trim_whitespace
        )
        return F.when(F.array_position(depths, 0) == F.array_size(tokens), children)

    return evaluate_once(
        cumulative_sums(F.transform(tokens, get_depth_delta)), split_children
    )


def _trim_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t\n\r"))


def _split_numeric_array(text: Column, quote: str, separator: str) -> Column:
    """Split a numeric array in the given format, or return null if ``text`` does not match."""
    number_pattern = _QUOTED_NUMBER_PATTERN if quote else _UNQUOTED_NUMBER_PATTERN
    delimiter = f"{quote}{separator}{quote}"
    matches_format = text.rlike(
        rf"\A\[{quote}{number_pattern}(?:{delimiter}{number_pattern})*+{quote}\]\z"
    )
    prefix_length = len(f"[{quote}")
    inner_bytes = F.substring(
        text.cast("binary"), prefix_length + 1, F.octet_length(text) - 2 * prefix_length
    )
    numbers_csv = F.replace(inner_bytes.cast("string"), F.lit(delimiter), F.lit(","))
    return F.when(matches_format, F.split(numbers_csv, ","))
