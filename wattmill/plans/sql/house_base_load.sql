WITH hours AS (
    SELECT house_id, household_id, plug_id, hour_start, avg(watts) AS hourly
    FROM ${loads}
    GROUP BY ALL
),
days AS (
    SELECT house_id, household_id, plug_id, floor(hour_start / 86400) AS day_no,
           greatest(min(hourly), 0) AS lowest, avg(hourly) AS daily
    FROM hours
    GROUP BY ALL
    HAVING count(*) >= 12
),
plugs AS (
    SELECT house_id, household_id, plug_id, avg(lowest) AS base, avg(daily) AS usual
    FROM days
    GROUP BY ALL
)
SELECT house_id,
       count(base) AS n_plugs,
       count(*) - count(base) AS n_plugs_left_out,
       sum(base) AS base_load,
       sum(usual) AS mean_load,
       CASE WHEN sum(usual) > 0 THEN sum(base) / sum(usual) END AS base_share
FROM (SELECT DISTINCT house_id, household_id, plug_id FROM readings)
LEFT JOIN plugs USING (house_id, household_id, plug_id)
GROUP BY ALL
