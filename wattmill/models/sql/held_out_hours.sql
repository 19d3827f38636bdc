WITH hours AS (
    SELECT house_id, household_id, plug_id, hour_start, avg(watts) AS actual_load
    FROM ${loads}
    GROUP BY ALL
),
baselines AS (
    SELECT house_id, household_id, plug_id, avg(actual_load) AS baseline_load
    FROM hours
    WHERE hour_start < 1710028800
    GROUP BY ALL
    HAVING count(*) >= 24
)
FROM hours NATURAL JOIN baselines WHERE hour_start >= 1710028800
