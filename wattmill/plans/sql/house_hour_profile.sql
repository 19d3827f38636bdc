WITH plug_slots AS (
    SELECT house_id, household_id, plug_id,
           isodow(make_timestamp(hour_start * 1000000)) >= 6 AS weekend,
           hour(make_timestamp(hour_start * 1000000))::INTEGER AS hour_of_day,
           count(*) AS n,
           avg(watts) AS mean_load
    FROM ${loads}
    GROUP BY ALL
)
SELECT house_id, weekend, hour_of_day,
       count(*) AS n_plugs, sum(n)::BIGINT AS n_loads, sum(mean_load) AS demand
FROM plug_slots
GROUP BY ALL
