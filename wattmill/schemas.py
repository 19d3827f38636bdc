"""The data model: key columns, reading fields and table schemas."""

# Composite key: household_id is unique only within a house, and plug_id only within a household.
PLUG_KEYS = ["house_id", "household_id", "plug_id"]

# The partition counts used for a benchmark trial of the averaging job.
SETTING_KEYS = ["num_mappers", "num_reducers"]

# Codes in the property column: work is the plug's cumulative kWh counter, load its power in watts.
WORK = 0
LOAD = 1
MEASURES = {"work": WORK, "load": LOAD}
JOULES_PER_KWH = 3.6e6

# More than a household socket can deliver; a higher load is a measurement error.
MAX_WATTS = 4_000

# Reading fields and their data types, in the order they appear in raw records.
READING_TYPES = {
    "id": "bigint",
    "timestamp": "int",
    "value": "float",
    "property": "int",
    "plug_id": "bigint",
    "household_id": "bigint",
    "house_id": "bigint",
}
READING_FIELDS = list(READING_TYPES)

READINGS_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in READING_TYPES.items()
)
FILE_LINES_SCHEMA = "file_name string, line_no bigint, line string"
MESSAGES_SCHEMA = (
    "partition_id bigint, msg_offset bigint, sent_at timestamp_ntz, payload binary"
)

TABLE_SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "reading_csv_lines": FILE_LINES_SCHEMA,
    "topic_messages": MESSAGES_SCHEMA,
    "reading_docs": "doc_id string, results array<array<string>>",
    "landed_docs": "doc_id string, body string",
    "result_docs": "doc_no bigint, body string",
    "trials": (
        "run_id bigint, iteration int, num_mappers int, num_reducers int, time_elapsed double"
    ),
    "trial_log_lines": "run_id bigint, line_no bigint, line string",
    "trial_sheet_lines": FILE_LINES_SCHEMA,
    "documents": "doc_id bigint, text string",
}
