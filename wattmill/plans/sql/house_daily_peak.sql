SELECT house_id, day,
       count(*)::INTEGER AS n_hours,
       avg(demand) AS mean_demand,
       max(demand) AS peak_demand,
       min(hour_start) FILTER (peak - demand <= 1e-6) AS peak_hour_start
FROM (SELECT *, max(demand) OVER (PARTITION BY house_id, day) AS peak FROM ${hourly_demand})
GROUP BY ALL
