SELECT if(property = 0, 'work', 'load') AS measure, house_id, household_id, plug_id,
       avg(value) AS mean_value
FROM readings
WHERE property IN (0, 1)
GROUP BY ALL
