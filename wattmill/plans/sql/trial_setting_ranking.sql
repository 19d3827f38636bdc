WITH means AS (
    SELECT run_id, num_mappers, num_reducers, count(*) AS n_trials,
           if(min(time_elapsed) = max(time_elapsed), min(time_elapsed), avg(time_elapsed))
               AS mean_time
    FROM trials
    WHERE isfinite(time_elapsed) AND time_elapsed > 0
    GROUP BY ALL
)
SELECT *,
       (row_number() OVER (run ORDER BY mean_time, num_mappers, num_reducers))::INTEGER AS place,
       mean_time / min(mean_time) OVER run AS slowdown
FROM means
WINDOW run AS (PARTITION BY run_id)
