WITH loads AS ${loads},
fleet AS (SELECT hour_start, median(watts) AS fleet_median FROM loads GROUP BY ALL),
plugs AS (
    SELECT house_id, household_id, plug_id, hour_start, median(watts) AS plug_median
    FROM loads
    GROUP BY ALL
)
SELECT house_id, hour_start, fleet_median,
       count(*) AS n_plugs,
       count(*) FILTER (plug_median > fleet_median) AS n_high,
       n_high / n_plugs AS share
FROM plugs JOIN fleet USING (hour_start)
GROUP BY house_id, hour_start, fleet_median
