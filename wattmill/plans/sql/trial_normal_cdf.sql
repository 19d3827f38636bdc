WITH scored AS (
    SELECT *,
           CASE WHEN min(time_elapsed) OVER setting < max(time_elapsed) OVER setting
               THEN (time_elapsed - avg(time_elapsed) OVER setting)
                    / stddev_samp(time_elapsed) OVER setting
           END AS z
    FROM trials
    WHERE isfinite(time_elapsed)
    WINDOW setting AS (PARTITION BY num_mappers, num_reducers)
)
SELECT * EXCLUDE (z) FROM ${normal_probabilities}
