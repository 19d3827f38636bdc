"""Test CSV, JSON and field decoding against the standard library. Malformed inputs are synthetic."""

import json
from datetime import datetime
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from tests import plain_python
from tests.compare import assert_same_rows
from wattmill.functions.csv_text import csv_fields
from wattmill.functions.json_text import json_object_members
from wattmill.functions.records import (
    decode_payload,
    encode_payload,
    parse_reading_fields,
)
from wattmill.plans.decoding import (
    validate_documents,
    validate_lines,
    validate_messages,
    valid_readings,
)
from wattmill.schemas import (
    FILE_LINES_SCHEMA,
    MESSAGES_SCHEMA,
    READING_TYPES,
    TABLE_SCHEMAS,
)
from wattmill.sources.tables import create_local_dataframe

JSON_SEEDS = [
    '["1", "1710000000", "2.5", "1", "0", "0", "0"]',
    '["1","1710000000","2.5","1","0","0","0"]',
    "[1,1710000000,2.50,1,0,0,0]",
    ' [ -0 , 1E+2, true, false, null, "a\\"b\\\\", "\\u00e9\\n", "],[", "配" ] ',
    '[[1, [2.0]], {"a": {"a": 1, "a": "}"}}, [], {}]',
    '{"0": ["1", 2.50], "\\u0031": {"x": [null]}, "0": "again", "a,b:": -1e-2}',
    "[]",
    "{ }",
    ' [ "a" , [[[[[{"b": "]"}, 1.0]]]]], null ] ',
    '{"0" : [[[[{"1": [], "2": ":"}]]]], "\\"": -0 }',
]
JSON_NOISE = [
    *"\"\\[]{},: \t\n\v\x00\x7f0-+.e/'é\N{BYTE ORDER MARK}",
    *("NaN", "null", "\\u12", '", "', '","'),
]


def generate_mutations(seeds: list[str], noise: list[str], count: int) -> list[str]:
    rng, texts = Random(1), set(seeds)
    while len(texts) < count:
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos] + rng.choice(["", *noise]) + text[pos + rng.randint(0, 1) :]
            )
        texts.add(text)
    return sorted(texts)


def evaluate_expression(spark, expression, values, data_type="string"):
    df = create_local_dataframe(
        spark, list(enumerate(values)), f"n int, input {data_type}"
    ).repartition(4)
    return [
        output
        for _, output in sorted(df.select("n", expression(F.col("input"))).collect())
    ]


def assert_matches_reference(results, reference_fn, values):
    for actual, value in zip(results, values, strict=True):
        assert actual == reference_fn(value), value


def test_csv_fields_match_reference_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product('a," \\', repeat=length)
    ]
    assert_matches_reference(
        evaluate_expression(spark, csv_fields, lines), plain_python.csv_fields, lines
    )


def test_decode_payload_matches_strict_json_parser(spark):
    invalid_utf8 = [
        b'["\xfc"]',
        b'["\xc0\xaf"]',
        b'["\xed\xa0\x80"]',
        '["a"]'.encode("utf-16"),
    ]
    texts = generate_mutations(JSON_SEEDS, JSON_NOISE, 20_000)
    payloads = [None, b"", *invalid_utf8, *map(str.encode, texts)]
    decoded = evaluate_expression(spark, decode_payload, payloads, "binary")
    assert_matches_reference(decoded, plain_python.decode_payload, payloads)
    assert sum(record is not None for record in decoded) > 1_000


def test_json_object_members_preserve_order_and_raw_text(spark):
    def parse_members(text):
        children = plain_python.parse_json_children(text, dict)
        if children is None:
            return None
        return [
            (name, raw) for (name, _), (_, raw) in zip(children[::2], children[1::2])
        ]

    texts = generate_mutations(JSON_SEEDS[4:], JSON_NOISE, 8_000)
    assert_matches_reference(
        evaluate_expression(spark, json_object_members, texts), parse_members, texts
    )


@pytest.mark.parametrize("depth", [65, 500, 2_000, 20_000])
def test_json_nesting_depth_is_unlimited(spark, depth):
    nested = '[{"a":' * (depth // 2) + '["]"]' + "}]" * (depth // 2)
    malformed = [
        nested[:-1],
        nested[1:],
        f"{nested}]",
        f"{nested}],[1",
        nested.replace('"]"', "1,"),
    ]
    payloads = [f'["1", {text}, 2.50]'.encode() for text in (nested, *malformed)]
    records = evaluate_expression(spark, decode_payload, payloads, "binary")
    assert records == [["1", nested, "2.50"], *[None] * len(malformed)]
    bodies = [f'{{"0": {text}, "1": []}}' for text in (nested, *malformed)]
    members = evaluate_expression(spark, json_object_members, bodies)
    assert members == [[("0", nested), ("1", "[]")], *[None] * len(malformed)]


def test_long_inputs_are_decoded_without_truncation(spark):
    long_text = 'dump "00" \\ ' * 50_000
    long_key_json = json.dumps({long_text: 1})
    texts = [
        json.dumps([long_text, 1]),
        f"[{'1,' * 50_000}{'9' * 2_000}]",
        f"[{long_key_json}]",
    ]
    assert evaluate_expression(
        spark, decode_payload, [text.encode() for text in texts], "binary"
    ) == [
        [long_text, "1"],
        ["1"] * 50_000 + ["9" * 2_000],
        [long_key_json],
    ]
    quoted = '"{}",x'.format(long_text.replace('"', '""'))
    assert evaluate_expression(spark, csv_fields, [quoted]) == [[long_text, "x"]]


def test_payload_encoding_round_trips(spark):
    records = [
        [],
        [""],
        ['"', "\\", " a ", "\x00\n\t", "配電盤 \N{ELECTRIC PLUG}", "null", ", "],
    ]
    payloads = evaluate_expression(spark, encode_payload, records, "array<string>")
    assert evaluate_expression(spark, decode_payload, payloads, "binary") == records


def test_numeric_field_parsing_matches_reference(spark):
    seeds = "0 -12 2147483647 -9223372036854775808 5.1e-3 .5 NaN -Infinity inf 0x1p3".split()
    noise = [
        *"+-0189.eEfdxpL_, \t\v\x00\x1f\x7f\N{NO-BREAK SPACE}\N{ARABIC-INDIC DIGIT THREE}"
    ]
    texts = [*generate_mutations(seeds, noise, 6_000), None, "1e50", "0" * 40 + "7"]
    df = create_local_dataframe(
        spark, [(text,) for text in texts], "text string"
    ).repartition(4)
    expected = [
        (
            text,
            *(
                plain_python.typed_field(text, data_type)
                for data_type in READING_TYPES.values()
            ),
        )
        for text in texts
    ]
    assert_same_rows(
        df.withColumns(parse_reading_fields(F.array_repeat("text", 7))), expected
    )


def test_valid_messages_are_parsed_into_readings(spark):
    noise = [*JSON_NOISE, *"0123456789", "f", "99999999999"]
    payloads = [
        text.encode() for text in generate_mutations(JSON_SEEDS[:3], noise, 30_000)
    ]
    rows = [
        (0, offset, datetime(2024, 3, 10), payload)
        for offset, payload in enumerate(payloads)
    ]
    validated_df = validate_messages(
        create_local_dataframe(spark, rows, MESSAGES_SCHEMA).repartition(4)
    )
    readings = map(plain_python.message_reading, payloads)
    expected = [
        (offset, *reading) for offset, reading in enumerate(readings) if reading
    ]
    assert_same_rows(valid_readings(validated_df, "msg_offset"), expected)
    assert len(expected) > 1_000


def test_valid_csv_lines_are_parsed_into_readings(spark):
    seeds = ["1,1710000000,2.5,1,0,0,0", '"1","1710000000","2.5",1,0,0,0,extra']
    lines = generate_mutations(
        seeds, [*'0123456789,". +-ef\t\x00', "99999999999"], 10_000
    )
    rows = [("a.csv", line_no, line) for line_no, line in enumerate(lines)]
    validated_df = validate_lines(
        create_local_dataframe(spark, rows, FILE_LINES_SCHEMA).repartition(4)
    )
    readings = (
        plain_python.parse_reading(plain_python.csv_fields(line)) for line in lines
    )
    expected = [
        (line_no, *reading) for line_no, reading in enumerate(readings) if reading
    ]
    assert_same_rows(valid_readings(validated_df, "line_no"), expected)
    assert len(expected) > 1_000


def test_rejected_records_report_first_validation_error(spark):
    valid = ["1", "2", "3", "0", "4", "5", "6"]
    records = [
        valid,
        None,
        ["x", "2"],
        ["1", None, "x", *valid[3:]],
        [*valid[:6], "6.0"],
    ]
    documents = create_local_dataframe(
        spark, [("a", records), ("b", None), ("c", [])], TABLE_SCHEMAS["reading_docs"]
    )
    assert_same_rows(
        validate_documents(documents).select("doc_id", "pos", "reason", "bad_field"),
        [
            ("a", 0, None, None),
            ("a", 1, "too_short", None),
            ("a", 2, "too_short", None),
            ("a", 3, "bad_field", "timestamp"),
            ("a", 4, "bad_field", "house_id"),
            ("b", -1, "no_results", None),
        ],
    )
