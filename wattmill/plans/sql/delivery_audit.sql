WITH arrivals AS (SELECT id, count(*) AS n FROM ${valid_messages} GROUP BY id)
SELECT file_name,
       count(*) AS n_lines,
       count(*) FILTER (verdict <> 'valid') AS n_invalid,
       count(DISTINCT id) FILTER (verdict = 'valid') AS n_ids,
       count(DISTINCT id) FILTER (verdict = 'valid' AND n IS NULL) AS n_missing,
       count(DISTINCT id) FILTER (verdict = 'valid' AND n = 1) AS n_once,
       count(DISTINCT id) FILTER (verdict = 'valid' AND n > 1) AS n_repeated
FROM ${checked_lines} LEFT JOIN arrivals USING (id)
GROUP BY file_name
