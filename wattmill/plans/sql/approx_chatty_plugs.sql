SELECT house_id, household_id, plug_id, count(*) AS approx_readings
FROM readings
GROUP BY ALL
HAVING count(*) * 100 >= (SELECT count(*) FROM readings)
