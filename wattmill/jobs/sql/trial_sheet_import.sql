WITH csv_text AS (
    SELECT file_name, line_no, regexp_replace(line, '^\x{FEFF}|\r$', '', 'g') AS line
    FROM trial_sheet_lines
),
trimmed AS (
    SELECT *, list_transform(
        record, lambda cell: regexp_replace(cell, '^[\s\v]+|[\s\v]+$', '', 'g')
    ) AS cells
    FROM ${csv_records}
)
SELECT file_name, line_no,
       cells[1]::INTEGER AS num_mappers,
       cells[2]::INTEGER AS num_reducers,
       cells[3]::DOUBLE AS time_elapsed,
       cells[4]::INTEGER AS iteration
FROM trimmed
WHERE regexp_full_match(
    cells[1] || ',' || cells[2] || ',' || cells[3] || ',' || cells[4],
    '\d{1,9},\d{1,9},\d+(\.\d+)?([eE][+-]?\d+)?,\d{1,9}'
)
