SELECT house_id, household_id, plug_id,
       count(*) AS n_loads,
       avg(watts) AS mean_load,
       stddev_samp(watts) AS sd_load,
       min(watts) AS min_load,
       max(watts) AS max_load,
       quantile_cont(watts, 0.9) AS p90,
       quantile_cont(watts, 0.95) AS p95,
       quantile_cont(watts, 0.99) AS p99
FROM ${loads}
GROUP BY ALL
