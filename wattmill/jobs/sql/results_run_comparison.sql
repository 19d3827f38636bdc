WITH earlier AS (
    SELECT house_id, household_id, plug_id,
           avg(value) FILTER (property = 1 AND isfinite(value)) AS load_before
    FROM readings
    GROUP BY ALL
),
later AS (
    SELECT house_id, household_id, plug_id,
           avg(value) FILTER (property = 1 AND isfinite(value)) AS load_after
    FROM ${valid_messages}
    GROUP BY ALL
)
SELECT house_id, household_id, plug_id,
       CASE WHEN later.plug_id IS NULL THEN 'gone'
            WHEN earlier.plug_id IS NULL THEN 'new'
            ELSE 'both'
       END AS status,
       load_before, load_after,
       if(load_before > 0, load_after / load_before, NULL) AS load_ratio
FROM earlier FULL JOIN later USING (house_id, household_id, plug_id)
