WITH counters AS (FROM ${one_per_second} WHERE property = 0)
SELECT l.house_id, l.household_id, l.plug_id, l.id, l."timestamp", l.value AS "load",
       if(l."timestamp" - c.moment <= 7200, c.value, NULL)::FLOAT AS "work",
       if(l."timestamp" - c.moment <= 7200, c.moment, NULL)::INTEGER AS work_timestamp
FROM ${loads} AS l
ASOF LEFT JOIN counters AS c
    ON l.house_id = c.house_id AND l.household_id = c.household_id AND l.plug_id = c.plug_id
    AND l."timestamp" >= c.moment
