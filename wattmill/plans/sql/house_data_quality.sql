WITH marked AS (
    SELECT *,
           count(value) FILTER (property = 0) OVER plug = 0
           OR count(value) FILTER (property = 1) OVER plug = 0 AS incomplete
    FROM readings
    WINDOW plug AS (PARTITION BY house_id, household_id, plug_id)
)
SELECT house_id,
       count(*) AS n_readings,
       count(*) - count(DISTINCT id) AS n_surplus,
       count(*) FILTER (value IS NULL) AS n_null,
       count(*) FILTER (NOT isfinite(value)) AS n_non_finite,
       count(*) FILTER (isfinite(value) AND value < 0) AS n_negative,
       count(*) FILTER (property NOT IN (0, 1)) AS n_unknown_property,
       count(DISTINCT (household_id, plug_id)) AS n_plugs,
       count(DISTINCT (household_id, plug_id)) FILTER (incomplete) AS n_incomplete_plugs
FROM marked
GROUP BY house_id
