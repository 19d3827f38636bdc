SELECT *,
       count(*) OVER copies AS n_copies,
       count(DISTINCT ("timestamp", value, property, plug_id, household_id, house_id))
           OVER copies > 1 AS conflicting
FROM readings
WINDOW copies AS (PARTITION BY id)
QUALIFY row_number() OVER (
    copies ORDER BY "timestamp", house_id, household_id, plug_id, property, value NULLS LAST
) = 1
