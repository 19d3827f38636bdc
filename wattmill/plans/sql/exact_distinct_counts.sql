SELECT coalesce(day::VARCHAR, 'all') AS period,
       count(*) AS n_readings,
       count(DISTINCT (house_id, household_id, plug_id)) AS n_plugs,
       count(DISTINCT id) AS n_ids
FROM (SELECT *, DATE '1970-01-01' + floor("timestamp" / 86400)::INTEGER AS day FROM readings)
GROUP BY ROLLUP (day)
