WITH marked AS (
    SELECT *,
           if(lag(value) OVER plug > 10 AND moment - lag(moment) OVER plug <= 7200, 0, 1) AS opens
    FROM ${one_per_second}
    WHERE property = 1
    WINDOW plug AS (PARTITION BY house_id, household_id, plug_id ORDER BY moment)
),
numbered AS (
    SELECT *,
           sum(opens) OVER (PARTITION BY house_id, household_id, plug_id ORDER BY moment) AS period
    FROM marked
    WHERE value > 10
)
SELECT house_id, household_id, plug_id,
       min(moment) AS period_start, max(moment) AS period_end,
       count(*) AS n_readings, avg(value) AS mean_load, max(value) AS peak_load
FROM numbered
GROUP BY house_id, household_id, plug_id, period
