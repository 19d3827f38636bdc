WITH combined AS (
    SELECT *, false AS added FROM readings
    UNION ALL BY NAME
    SELECT *, true AS added FROM ${docs_flatten} ANTI JOIN readings USING (id)
),
days AS (
    SELECT DATE '1970-01-01' + floor("timestamp" / 86400)::INTEGER AS day,
           house_id, household_id, plug_id,
           count(*) AS n_readings,
           avg(value) FILTER (property = 0 AND isfinite(value)) AS "work",
           avg(value) FILTER (property = 1 AND isfinite(value)) AS "load",
           bool_or(added) AS gained
    FROM combined
    GROUP BY ALL
)
SELECT * EXCLUDE (gained), bool_or(gained) OVER (PARTITION BY day) AS rewritten FROM days
