SELECT num_mappers, num_reducers,
       count(*) AS n_trials,
       avg(time_elapsed) AS mean_time,
       stddev_samp(time_elapsed) AS sd_time,
       quantile_cont(time_elapsed, 0.9) AS p90,
       quantile_cont(time_elapsed, 0.95) AS p95,
       quantile_cont(time_elapsed, 0.99) AS p99
FROM trials
WHERE isfinite(time_elapsed)
GROUP BY ALL
