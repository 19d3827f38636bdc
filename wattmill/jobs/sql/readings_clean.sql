SELECT DISTINCT *
FROM readings
WHERE property IN (0, 1)
  AND isfinite(value) AND value >= 0
  AND "timestamp" >= epoch(TIMESTAMP '2000-01-01')
