WITH hours AS (
    SELECT house_id, household_id, plug_id, hour_start, avg(watts) AS hourly
    FROM ${loads}
    WHERE "timestamp" >= epoch(DATE '1971-01-01')
    GROUP BY ALL
)
SELECT house_id, household_id, a.plug_id AS plug_a, b.plug_id AS plug_b, count(*) AS n_hours,
       CASE WHEN count(DISTINCT a.hourly) > 1 AND count(DISTINCT b.hourly) > 1
           THEN corr(a.hourly, b.hourly)
       END AS correlation
FROM hours AS a JOIN hours AS b USING (house_id, household_id, hour_start)
WHERE a.plug_id < b.plug_id
GROUP BY ALL
