SELECT house_id, household_id, plug_id,
       avg(value) FILTER (property = 0) AS "work",
       avg(value) FILTER (property = 1) AS "load"
FROM ${docs_flatten}
GROUP BY ALL
