WITH moments AS (
    SELECT DISTINCT house_id, household_id, plug_id, "timestamp"::BIGINT AS gap_start FROM readings
)
SELECT *,
       coalesce(lead(gap_start) OVER plug, max(gap_start) OVER ()) AS gap_end,
       gap_end - gap_start AS gap_s,
       lead(gap_start) OVER plug IS NULL AS ongoing
FROM moments
WINDOW plug AS (PARTITION BY house_id, household_id, plug_id ORDER BY gap_start)
QUALIFY gap_s > 7200
