WITH plug_hours AS (
    SELECT house_id, household_id, plug_id, hour_start, avg(watts) AS mean_load
    FROM ${loads}
    GROUP BY ALL
)
SELECT house_id, hour_start, DATE '1970-01-01' + floor(hour_start / 86400)::INTEGER AS day,
       sum(mean_load) AS demand
FROM plug_hours
GROUP BY ALL
