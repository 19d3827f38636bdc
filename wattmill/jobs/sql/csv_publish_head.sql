SELECT file_name,
       (row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1)::INTEGER AS idx,
       line_no, fields, message
FROM ${csv_publish_messages}
QUALIFY idx <= 1000
