WITH json_text AS ${body_members},
raw_records AS (
    SELECT record FROM ${checked_lines}
    UNION ALL SELECT record FROM ${checked_messages}
    UNION ALL SELECT unnest(results) FROM reading_docs
    UNION ALL SELECT record FROM ${json_records}
),
distinct_readings AS (
    SELECT DISTINCT id, "timestamp", value, property, plug_id, household_id, house_id
    FROM ${typed_records}
    WHERE verdict = 'valid'
)
SELECT house_id, household_id, plug_id,
       count(*) AS n_readings,
       avg(value) FILTER (property = 0) AS "work",
       avg(value) FILTER (property = 1) AS "load"
FROM distinct_readings
GROUP BY ALL
