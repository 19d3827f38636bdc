WITH holds AS (
    SELECT *, least(coalesce(lead(moment) OVER plug, moment), moment + 7200) AS ending
    FROM ${one_per_second}
    WHERE property = 1
    WINDOW plug AS (PARTITION BY house_id, household_id, plug_id ORDER BY moment)
),
shares AS (
    SELECT *, least(ending, (day_no + 1) * 86400) - greatest(moment, day_no * 86400) AS held
    FROM (SELECT *, floor(moment / 86400)::BIGINT + unnest([0, 1]) AS day_no FROM holds)
)
SELECT house_id, household_id, plug_id,
       DATE '1970-01-01' + day_no::INTEGER AS day,
       sum(held)::BIGINT AS covered_s,
       sum(value * held) / sum(held) AS weighted_load
FROM shares
WHERE held > 0
GROUP BY ALL
