WITH sound AS (
    SELECT [house_id, household_id, plug_id] AS plug, "timestamp" // 604800 AS week, property,
           "timestamp"::BIGINT AS since, max(value)::DOUBLE AS reading
    FROM readings
    WHERE isfinite(value) AND value >= 0 AND "timestamp" >= 946684800
      AND (property = 0 OR property = 1 AND value <= 4000)
    GROUP BY ALL
),
spans AS (
    SELECT *, lead(since) OVER series AS until, lead(reading) OVER series - reading AS rise
    FROM sound
    WINDOW series AS (PARTITION BY plug, week, property ORDER BY since)
),
steps AS (
    FROM spans
    WHERE property = 0
    QUALIFY until - since <= 7200 AND rise * 3.6e6 <= (until - since) * 4000 AND min(rise) OVER (
        PARTITION BY plug, week ORDER BY since ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING
    ) >= 0
),
shared AS (
    SELECT s.plug, s.since, s.until - s.since AS seconds, s.rise, h.reading AS watts,
           least(s.until, h.until, h.since + 7200) - greatest(s.since, h.since) AS overlap
    FROM steps AS s JOIN spans AS h USING (plug, week)
    WHERE h.property = 1 AND overlap > 0
),
covered AS (
    SELECT plug, since, seconds, rise, sum(watts * overlap) AS joules
    FROM shared
    GROUP BY plug, since, seconds, rise
    HAVING sum(overlap) = seconds
),
plugs AS (
    SELECT plug, coalesce(sum(seconds), 0)::BIGINT AS compared_s,
           coalesce(sum(rise), 0) AS counter_kwh, coalesce(sum(joules), 0) / 3.6e6 AS load_kwh
    FROM (SELECT DISTINCT [house_id, household_id, plug_id] AS plug FROM readings)
    LEFT JOIN covered USING (plug)
    GROUP BY plug
)
SELECT plug[1] AS house_id, plug[2] AS household_id, plug[3] AS plug_id, * EXCLUDE (plug),
       CASE WHEN load_kwh > 0 THEN counter_kwh / load_kwh END AS ratio,
       CASE
           WHEN plug NOT IN (SELECT plug FROM sound WHERE property = 0) THEN 'no_counter'
           WHEN plug NOT IN (SELECT plug FROM sound WHERE property = 1) THEN 'no_load'
           WHEN compared_s < 43200 THEN 'too_little_overlap'
           WHEN greatest(counter_kwh, load_kwh) < 0.05 THEN 'idle'
           WHEN counter_kwh * 1.5 < load_kwh THEN 'counter_slow'
           WHEN counter_kwh > load_kwh * 1.5 THEN 'counter_fast'
           ELSE 'agrees'
       END AS status
FROM plugs
