SELECT house_id, household_id, plug_id,
       count(*) AS n_readings,
       avg(value) FILTER (property = 0) AS "work",
       avg(value) FILTER (property = 1) AS "load"
FROM ${checked_lines}
WHERE verdict = 'valid'
GROUP BY ALL
