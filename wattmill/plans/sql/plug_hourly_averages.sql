SELECT house_id, household_id, plug_id,
       floor("timestamp" / 3600)::BIGINT * 3600 AS hour_start,
       count(value) FILTER (property = 0) AS n_work,
       count(value) FILTER (property = 1) AS n_load,
       avg(value) FILTER (property = 0) AS "work",
       avg(value) FILTER (property = 1) AS "load"
FROM readings
GROUP BY ALL
