WITH RECURSIVE cuts AS (
    SELECT house_id, household_id, plug_id, count(*) AS n_loads, list(watts) AS kept, 0 AS n_cuts
    FROM ${loads}
    GROUP BY house_id, household_id, plug_id
    UNION ALL
    SELECT house_id, household_id, plug_id, n_loads, remaining, n_cuts + 1
    FROM (
        SELECT *, list_filter(kept, lambda watts: abs(watts - mean) <= 3 * deviation) AS remaining
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM cuts)
    )
    WHERE n_cuts < 10 AND list_min(kept) < list_max(kept) AND len(remaining) < len(kept)
)
SELECT house_id, household_id, plug_id, n_loads,
       len(kept) AS n_kept, list_avg(kept) AS clipped_load, n_cuts AS n_rounds
FROM cuts
QUALIFY n_cuts = max(n_cuts) OVER (PARTITION BY house_id, household_id, plug_id)
