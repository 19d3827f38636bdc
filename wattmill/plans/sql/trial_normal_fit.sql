WITH ranked AS (
    SELECT *,
           row_number() OVER (setting ORDER BY time_elapsed) AS place,
           count(*) OVER setting AS n
    FROM ${trial_normal_cdf}
    WHERE cdf IS NOT NULL
    WINDOW setting AS (PARTITION BY num_mappers, num_reducers)
)
SELECT num_mappers, num_reducers,
       count(*) AS n_trials,
       max(greatest(place / n - cdf, cdf - (place - 1) / n)) AS ks_distance,
       count(*) FILTER (cdf > 0.99) / count(*) AS share_above_p99
FROM ranked
GROUP BY ALL
