WITH plugs AS (
    SELECT house_id, household_id, plug_id, count(*) AS n,
           avg(value) FILTER (property = 0 AND isfinite(value)) AS "work",
           avg(value) FILTER (property = 1 AND isfinite(value)) AS "load"
    FROM readings
    GROUP BY ALL
)
SELECT CASE grouping(house_id, household_id) WHEN 0 THEN 'household' WHEN 1 THEN 'house' ELSE 'all'
       END AS level,
       house_id, household_id,
       count(*) AS n_plugs,
       coalesce(sum(n), 0)::BIGINT AS n_readings,
       avg("work") AS avg_work,
       avg("load") AS avg_load,
       sum("load") AS total_load
FROM plugs
GROUP BY ROLLUP (house_id, household_id)
