WITH observed AS (
    SELECT house_id, household_id, plug_id, hour_start, avg(watts) AS mean_load
    FROM ${loads}
    GROUP BY ALL
),
followed AS (
    SELECT *, lead(hour_start) OVER plug AS next_hour
    FROM observed
    WINDOW plug AS (PARTITION BY house_id, household_id, plug_id ORDER BY hour_start)
)
SELECT house_id, household_id, plug_id, hour_start + 3600 * age AS hour_start, mean_load,
       age::INTEGER AS age_hours
FROM (SELECT *, unnest(range(7)) AS age FROM followed) AS aged
WHERE age = 0 OR aged.hour_start + 3600 * age < next_hour
