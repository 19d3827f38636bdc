WITH times AS (
    SELECT num_mappers, num_reducers, time_elapsed, count(*) AS n, min(cdf) AS normal_cdf
    FROM ${trial_normal_cdf}
    GROUP BY ALL
)
SELECT num_mappers, num_reducers, time_elapsed,
       (sum(n) OVER setting)::BIGINT AS n_trials,
       n / sum(n) OVER setting AS share,
       sum(n) OVER (setting ORDER BY time_elapsed) / sum(n) OVER setting AS observed_cdf,
       normal_cdf
FROM times
WINDOW setting AS (PARTITION BY num_mappers, num_reducers)
