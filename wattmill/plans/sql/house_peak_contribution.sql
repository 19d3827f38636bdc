WITH hours AS (FROM ${hourly_demand} WHERE hour_start >= 946684800),
fleet_hours AS (SELECT day, hour_start, sum(demand) AS total FROM hours GROUP BY ALL),
fleet AS (
    SELECT day,
           min(hour_start) FILTER (peak - total <= 1e-6) AS peak_hour_start,
           max(total) AS fleet_demand
    FROM (SELECT *, max(total) OVER (PARTITION BY day) AS peak FROM fleet_hours)
    GROUP BY ALL
),
houses AS (
    SELECT house_id, day, peak_hour_start, fleet_demand,
           coalesce(max(hours.demand) FILTER (hour_start = peak_hour_start), 0) AS demand,
           max(hours.demand) AS own_peak
    FROM hours JOIN fleet USING (day)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN fleet_demand > 0 THEN demand / fleet_demand END AS share,
       CASE WHEN own_peak > 0 THEN demand / own_peak END AS coincidence
FROM houses
