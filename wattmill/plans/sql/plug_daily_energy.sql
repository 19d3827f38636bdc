WITH steps AS (
    SELECT *, value - lag(value) OVER plug AS rise
    FROM ${one_per_second}
    WHERE property = 0
    WINDOW plug AS (PARTITION BY house_id, household_id, plug_id ORDER BY moment)
)
SELECT house_id, household_id, plug_id,
       DATE '1970-01-01' + floor(moment / 86400)::INTEGER AS day,
       count(*) AS n_steps,
       count(*) FILTER (rise < 0) AS n_falls,
       sum(greatest(rise, 0)) AS energy_kwh
FROM steps
WHERE rise IS NOT NULL
GROUP BY ALL
