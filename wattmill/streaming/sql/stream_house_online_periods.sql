WITH moments AS (
    SELECT house_id, "timestamp"::BIGINT AS moment, count(*) AS n
    FROM ${valid_messages}
    GROUP BY ALL
),
marked AS (
    SELECT *, if(moment - lag(moment) OVER house <= 1800, 0, 1) AS opens
    FROM moments
    WINDOW house AS (PARTITION BY house_id ORDER BY moment)
)
SELECT house_id, min(moment) AS period_start, max(moment) AS period_end,
       sum(n)::BIGINT AS n_readings
FROM (SELECT *, sum(opens) OVER (PARTITION BY house_id ORDER BY moment) AS period FROM marked)
GROUP BY house_id, period
