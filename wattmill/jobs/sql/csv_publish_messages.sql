SELECT file_name, line_no, record AS fields, to_json(record)::VARCHAR AS message
FROM ${checked_lines}
