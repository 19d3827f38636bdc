SELECT *, value::DOUBLE AS watts, floor("timestamp" / 3600)::BIGINT * 3600 AS hour_start
FROM readings
WHERE property = 1 AND isfinite(value)
