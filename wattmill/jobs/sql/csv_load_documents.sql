WITH chunked AS (
    SELECT *, (row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1) // 1000 AS chunk_no
    FROM ${checked_lines}
)
SELECT file_name, chunk_no, file_name || '#' || chunk_no AS doc_id,
       count(*)::INTEGER AS n_records, list(record ORDER BY line_no) AS results
FROM chunked
GROUP BY file_name, chunk_no
