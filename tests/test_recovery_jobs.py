"""Tests for recovery from result documents and the quarantine. All corrupt data is synthetic."""

import json
import re

from tests.compare import assert_same_rows
from tests.plain_python import parse_json_children
from wattmill.jobs.results import import_result_documents, saved_run_export
from wattmill.schemas import MEASURES, PLUG_KEYS
from wattmill.sources.tables import read_table


def parse_result_entry(entry):
    if not isinstance(entry, dict):
        return None
    ids = [entry.get(name) for name in PLUG_KEYS]
    means = [entry.get(name) for name in MEASURES]
    if not all(type(value) is int and -(2**63) <= value < 2**63 for value in ids):
        return None
    special_values = (None, "NaN", "Infinity", "-Infinity")
    if not all(type(mean) in (int, float) or mean in special_values for mean in means):
        return None
    return *ids, *(None if mean is None else float(mean) for mean in means)


def test_every_entry_is_either_imported_or_quarantined(spark, any_dir, tmp_path):
    documents = read_table(spark, any_dir, "result_docs")
    valid = []
    invalid = []
    for doc_no, body in documents.collect():
        if (children := parse_json_children(body or "", dict)) is None:
            invalid.append((doc_no, None, body))
            continue
        raw_fields = {
            key: text for (key, _), (_, text) in zip(children[::2], children[1::2])
        }
        metadata = [json.loads(raw_fields.get(key, "null")) for key in ("_id", "_rev")]
        metadata = [value if isinstance(value, str) else None for value in metadata]
        for key in filter(re.compile("0|[1-9][0-9]{0,8}").fullmatch, raw_fields):
            if row := parse_result_entry(json.loads(raw_fields[key])):
                valid.append((doc_no, *metadata, int(key), *row))
            else:
                invalid.append((doc_no, int(key), raw_fields[key]))

    assert valid and invalid
    assert_same_rows(import_result_documents(documents, f"{tmp_path}/out"), valid)
    quarantined = spark.read.parquet(f"{tmp_path}/out/outcome=quarantined")
    assert_same_rows(quarantined.select("doc_no", "idx", "text"), invalid)
