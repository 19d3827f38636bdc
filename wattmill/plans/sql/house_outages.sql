WITH moments AS (
    SELECT DISTINCT house_id, "timestamp"::BIGINT AS gap_start
    FROM readings
    WHERE "timestamp" >= epoch(TIMESTAMP '2000-01-01')
),
steps AS (
    SELECT *,
           lead(gap_start) OVER (PARTITION BY house_id ORDER BY gap_start) AS resumed,
           coalesce(resumed, max(gap_start) OVER ()) AS gap_end
    FROM moments
)
SELECT house_id, gap_start, gap_end, gap_end - gap_start AS gap_s, resumed IS NULL AS ongoing
FROM steps
WHERE gap_s > 7200
