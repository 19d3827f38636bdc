SELECT house_id, household_id, plug_id,
       floor("timestamp" / 3600)::BIGINT * 3600 AS hour_start,
       count(*) AS n_readings,
       avg(value) FILTER (property = 0) AS "work",
       avg(value) FILTER (property = 1) AS "load"
FROM ${valid_messages}
WHERE epoch_us(sent_at) <= (hour_start + 7200) * 1000000
GROUP BY ALL
