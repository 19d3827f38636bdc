WITH windowed AS (
    SELECT house_id, value,
           (floor("timestamp" / 900)::BIGINT - unnest(range(4))) * 900 AS window_start
    FROM ${valid_messages}
    WHERE property = 1 AND isfinite(value)
)
SELECT house_id, window_start,
       count(*) AS n_loads, avg(value) AS mean_load, max(value)::DOUBLE AS max_load
FROM windowed
GROUP BY ALL
