WITH plugs AS (
    SELECT house_id, household_id, plug_id, avg(watts) AS mean_load FROM ${loads} GROUP BY ALL
)
SELECT house_id,
       (row_number() OVER (house ORDER BY mean_load DESC, household_id, plug_id))::INTEGER AS place,
       household_id, plug_id, mean_load,
       if(sum(mean_load) OVER house > 0, mean_load / sum(mean_load) OVER house, NULL) AS share
FROM plugs
WINDOW house AS (PARTITION BY house_id)
QUALIFY place <= 3
