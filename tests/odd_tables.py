"""Small edge-case tables for tests. All data, including the corrupted text, is synthetic."""

import json
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import cache
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from wattmill.schemas import TABLE_SCHEMAS

MIDNIGHT = 1_710_028_800
EPOCH = datetime(1970, 1, 1)
INT_MAX, BIGINT_MAX = 2**31 - 1, 2**63 - 1

_ARROW_TYPES = {
    "array<array<string>>": pa.list_(pa.list_(pa.string())),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "double": pa.float64(),
    "float": pa.float32(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Keys are (plug_id, household_id, house_id). Sampling is skewed: the first plug gets a third of all readings.
_PLUG_KEYS = [
    *[(0, 0, 0)] * 3,
    *[(1, 0, 0), (0, 1, 0), (2, 1, 0), (0, 0, 1), (-3, -2, -5000), (1, 1, 2**40)],
]

_MALFORMED_RECORDS = [
    [],
    ["1", "2", "3"],
    ["id", "timestamp", "value", "property", "plug_id", "household_id", "house_id"],
    ["1.0", "2", "3", "1", "0", "0", "0"],
    [str(BIGINT_MAX + 1), "2", "3", "1", "0", "0", "0"],
    ["1", str(INT_MAX + 1), "3", "1", "0", "0", "0"],
    ["1", "2", "3,5", "1", "0", "0", "0"],
    ["1", "2", "3f", "1", "0", "0", "0"],
    ["1", "2", "3", "", "0", "0", "0"],
    ["1", "2", "3", "1", "1_000", "0", "0"],
    ["1", "2", "3", "1", "0", "\N{ARABIC-INDIC DIGIT THREE}", "0"],
    ["1", "2", "3", "1", "0", "0", "0x1"],
]


def write_rows(path: Path, table_name: str, rows: Sequence[Sequence]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    columns = [column.split() for column in TABLE_SCHEMAS[table_name].split(", ")]
    arrays = {
        name: pa.array([row[index] for row in rows], _ARROW_TYPES[data_type])
        for index, (name, data_type) in enumerate(columns)
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(arrays), path)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write each table to a Parquet file in ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


@cache
def odd_tables() -> dict[str, list[tuple]]:
    """Return edge-case rows for every table. Raw sources overlap each other and the typed readings."""
    rng = Random(20_240_310)
    readings = _generate_readings(rng, first_id=0, start=MIDNIGHT - 3 * 86_400)
    extra_readings = _generate_readings(
        rng, first_id=10**9, start=MIDNIGHT - 6 * 86_400
    )
    pool = [row for row in readings[::3] + extra_readings[:300] if row[2] is not None]

    def sample_raw_records(n: int) -> list[list[str]]:
        return [_to_raw_record(rng, rng.choice(pool)) for _ in range(n)]

    tables = {
        "readings": readings,
        "reading_csv_lines": _generate_csv_lines(rng, sample_raw_records(2_300)),
        "topic_messages": _generate_messages(rng, sample_raw_records(900)),
        "reading_docs": _generate_reading_docs(sample_raw_records(10_400)),
        "landed_docs": _generate_landed_docs(sample_raw_records(40)),
        "result_docs": _generate_result_docs(),
        "trials": _generate_trials(rng),
        "trial_log_lines": _generate_log_lines(rng),
        "trial_sheet_lines": _generate_sheet_lines(),
        "documents": _generate_texts(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_readings(rng: Random, first_id: int, start: int) -> list[tuple]:
    rows = []
    plug_timestamps = dict.fromkeys(_PLUG_KEYS, start)
    for n in range(1_500):
        plug = rng.choice(_PLUG_KEYS)
        plug_timestamps[plug] += rng.choice(
            [0, 0, 1, 60, 600, 1_799, 1_800, 1_801, 3_600, 7_200, 7_201]
        )
        typical_value = rng.choice(
            [0.0, 2.5, 10.0, rng.uniform(0, 200), rng.uniform(11, 200)]
        )
        edge_value = rng.choice([None, nan, inf, -inf, -0.0, -4.25, 9_000.0])
        value = (
            edge_value if rng.random() < 0.06 and plug != (1, 0, 0) else typical_value
        )
        rows.append(
            (
                first_id + n,
                plug_timestamps[plug],
                value,
                rng.choice([0, 0, 1, 1, 1, 7]),
                *plug,
            )
        )

    duplicates = rng.sample(rows, 60) + [rows[5]] * 40
    corrections = [
        (*row[:2], rng.choice([None, nan, 1.5]), *row[3:]) for row in rows[:30]
    ]
    near_epoch = [-86_401, -86_400, -1, 0, 59]
    boundary_timestamps = [
        -INT_MAX - 1,
        *near_epoch,
        MIDNIGHT - 1,
        MIDNIGHT,
        INT_MAX - 1,
        INT_MAX,
    ]
    boundary_rows = [
        (reading_id, timestamp, 20.0 + index, property_code, 5, 5, BIGINT_MAX)
        for index, timestamp in enumerate(boundary_timestamps)
        for reading_id, property_code in ((BIGINT_MAX, 0), (-BIGINT_MAX - 1, 1))
    ]
    special_plug_rows = [
        *((-1, start + n, 0.1, 1, 1, 9, 9) for n in range(35)),
        *((-2, start + n, 4.0**n, 1, 2, 9, 9) for n in range(45)),
        (-3, start, 5.0, 1, 3, 9, 9),
        (-4, start, None, 1, 4, 9, 9),
        (-5, start, 1.0, 0, 5, 9, 9),
        (-6, start, 1.0, -1, 6, 9, 9),
        (-7, start, -2.0, 1, 0, 0, 10),
    ]
    return rows + duplicates + corrections + boundary_rows + special_plug_rows


def _to_raw_record(rng: Random, reading: tuple) -> list[str]:
    if rng.random() < 0.08:
        return rng.choice(_MALFORMED_RECORDS)
    fields = [
        str(round(field, 3)) if isinstance(field, float) else str(field)
        for field in reading
    ]
    index = rng.randrange(7)
    if fields[index][0].isdigit():
        fields[index] = rng.choice(["{}", "{}", "{}", " {}\t", "+{}", "00{}"]).format(
            fields[index]
        )
    return fields + rng.choice([[], [], [], [""], ['said "ok", küche \\ 配電盤']])


def _generate_csv_lines(rng: Random, records: list[list[str]]) -> list[tuple]:
    def format_field(text: str) -> str:
        needs_quotes = "," in text or '"' in text or rng.random() < 0.02
        return '"{}"'.format(text.replace('"', '""')) if needs_quotes else text

    lines = [",".join(map(format_field, record)) for record in records] + [
        '"open',
        'a"b,"c"d',
        ",",
    ]
    files = ["long#1.csv"] * 8 + ["ü b.csv", ""]
    return [(rng.choice(files), 3 * n + 5, line) for n, line in enumerate(lines)]


def _generate_messages(rng: Random, records: list[list[str]]) -> list[tuple]:
    def generate_send_time(record: list[str]) -> datetime:
        event_time = int(record[1]) if record not in _MALFORMED_RECORDS else MIDNIGHT
        late_cutoff = event_time - event_time % 3_600 + 7_200
        base = rng.choice([event_time - 5, event_time + 3_600, late_cutoff])
        micros = rng.choice([0, 1])
        return EPOCH + timedelta(
            seconds=base + rng.choice([0, 0, 1]), microseconds=micros
        )

    messages = [
        (
            generate_send_time(record),
            json.dumps(record, ensure_ascii=rng.random() < 0.5).encode(),
        )
        for record in records
    ]
    edge_case_payloads = [
        None,
        b"",
        b"null",
        b'{"a": 1}',
        b"['1']",
        b'["1", "2"',
        b'["1"] x',
        b'["k\xfcche"]',
        b"[1,]",
        b"[NaN]",
        b" [7,1710028800,1.50e1,1,0,0,0] ",
        b'[8, 1710028800, -0, 1, 0, 0, 0, {"a": [1.0, "]"]}, true, null]',
        b"[9,1710028800,1,1.0,0,0,0]",
        b'["9",null,"1","1","0","0","0"]',
    ]
    messages += [
        (datetime(2024, 3, 10, 2, 30), payload) for payload in edge_case_payloads
    ]
    rows = [
        (rng.choice([0, 0, 1, 7]), 10_000 - 2 * n, *message)
        for n, message in enumerate(messages)
    ]
    return [*rows, (99, 4, EPOCH, None)]


def _generate_reading_docs(records: list[list[str]]) -> list[tuple]:
    return [
        ("big", records[:10_200]),
        ("a", records[10_200:10_300]),
        ("B", records[10_200:10_300]),
        ("\uffff", [None, ["1", None, "3", "1", "0", "0", "0"], *records[10_300:]]),
        ("\U0001f50c", []),
        ("_design/views", None),
        ("", [None]),
    ]


def _generate_landed_docs(records: list[list[str]]) -> list[tuple]:
    records_by_index = {str(n): record for n, record in enumerate(records)}
    bodies = [
        json.dumps({"_id": "x", "_rev": "1-a", **records_by_index}, sort_keys=True),
        json.dumps(records_by_index, indent=1),
        '{"1": ["old"], "0": [1.50, null, {"k": [2e1]}], "1": ["new"], "2": [], "2": "gone"}',
        '{"\\u0030": ["escaped name"], "00": ["no"], "1234567890": ["no"],'
        ' "-1": ["no"], "5": null}',
        '{"_id": "no entries"}',
        '{"spare": ["1", "2", "3", "1", "77", "77", "77"]}',
        "{}",
        '{"0": ["cut',
        '{"0": []} trailing',
        '{"0": [],}',
        '[["not an object"]]',
        "",
        None,
    ]
    return [(f"landed-{n}", body) for n, body in enumerate(bodies)]


def _generate_result_docs() -> list[tuple]:
    plug = '"house_id": 1, "household_id": -0, "plug_id": 9223372036854775807'
    rows = [
        f'{{{plug}, "work": 0.1, "load": null}}',
        f'{{{plug}, "work": "NaN", "load": "-\\u0049nfinity", "extra": {"[" * 90}{"]" * 90}}}',
        f'{{{plug}, "work": "none", "work": 1E+999, "Load": "ignored"}}',
        f'{{{plug}, "load": "nan"}}',
        f'{{{plug}, "load": "1.5"}}',
        f'{{{plug}, "work": true}}',
        f'{{{plug}, "house_id": 1.0}}',
        f'{{{plug}, "house_id": "1"}}',
        f'{{{plug}, "plug_id": 9223372036854775808}}',
        '{"house_id": 1}',
        "[1, 2, 3]",
        "null",
    ]
    entries = ",\n".join(f'"{index}": {row}' for index, row in enumerate(rows))
    bodies = [
        f'{{"_id": "a", "_rev": "1-\\u00e9", {entries}}}',
        f'{{"_id": "old", "_id": 7, "0": null, "0": {rows[0]}, "01": {rows[0]}, "9": {rows[0]}}}',
        f'{{"0": {rows[0]}, "0": 5, "1000000000": {rows[0]}}}',
        *(
            "{}",
            "[]",
            "",
            None,
            f'{{"0": {rows[0]},}}',
            f'{{"0": {rows[0]}',
            '{"0": NaN}',
        ),
    ]
    return list(enumerate(bodies))


def _generate_trials(rng: Random) -> list[tuple]:
    rows = [
        (run, n + 1, mappers, reducers, rng.gauss(10 + mappers / 20, 1))
        for run in range(6)
        for n, (mappers, reducers) in enumerate(
            [(10, 2), (10, 2), (50, 5), (100, 10)] * 8
        )
    ]
    edge_case_times = [
        (0, 40, 50, 5, elapsed) for elapsed in (None, nan, inf, -inf, 0.0, -3.0)
    ]
    outliers = [(1, 41, 10, 2, 900.0)]
    tied_times = [(7, n, 3, n % 2, 0.1) for n in range(7)]
    rare_configs = [(8, 1, 120, 1, 4.0), (9, 1, 120, 7, None)]
    return rows + rows[:5] + edge_case_times + outliers + tied_times + rare_configs


def _generate_log_lines(rng: Random) -> list[tuple]:
    prefix = "Num_Mappers: 10 Num_Reducers: 2 Time_Elapsed:"
    suffixes = [
        "25.5",
        "7",
        "1.5e+01 \r",
        "2E3",
        "None",
        "-1",
        "5.",
        ".5",
        "3 (retry)",
        " 4",
    ]
    lines = [f"job - {prefix} {suffix}" for suffix in suffixes] + [
        "",
        "x" * 20_000,
        f"{prefix} 1".lower(),
        f"{prefix} 1{prefix.replace('10', '007')} 2",
        f"{prefix.replace('10', '1234567890')} 3",
    ]
    return [(rng.choice([1, 1, 2, 3]), 2 * n, rng.choice(lines)) for n in range(200)]


def _generate_sheet_lines() -> list[tuple]:
    lines = [
        "\N{BYTE ORDER MARK}Num_Mappers,Num_Reducers,Time_Elapsed,Iteration,,\r",
        '\N{BYTE ORDER MARK}"10",2,1.5,1',
        '10,2,2.5e0,"2\r',
        " 50 ,\t5, 3 ,003,,mean,=AVERAGE(C2:C11)\r",
        ",,,,\r",
        "",
        '10,2,"2,5",1',
        "10,2,2.5 s,1",
        "10,2,+2.5,1",
        "10,2,,1",
        "10,2,2.5",
        "1234567890,2,2.5,1",
    ]
    rows = [
        (name, n, line)
        for name in ("a.csv", "b.csv")
        for n, line in enumerate(lines * 2)
    ]
    return [*rows, ("notes.csv", 0, '"nothing, really"')]


def _generate_texts() -> list[tuple]:
    non_ascii = "é e\N{COMBINING ACUTE ACCENT} x\N{LINE SEPARATOR}y\r"
    texts = [None, "", "\n", " ", "a  b \r\nA\tb\ra\n\n", non_ascii, "\n\r", "a: 1"]
    return list(enumerate(texts * 2))
