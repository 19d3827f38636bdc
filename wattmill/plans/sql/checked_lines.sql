WITH csv_text AS (FROM reading_csv_lines),
raw_records AS ${csv_records}
FROM ${typed_records}
