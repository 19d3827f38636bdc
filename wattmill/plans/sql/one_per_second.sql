SELECT house_id, household_id, plug_id, property, "timestamp"::BIGINT AS moment,
       max(value)::DOUBLE AS value
FROM readings
WHERE isfinite(value)
GROUP BY ALL
