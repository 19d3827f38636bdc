WITH matched AS (
    SELECT run_id, line_no, regexp_extract(
        line,
        'Num_Mappers: (\d{1,9}) Num_Reducers: (\d{1,9}) '
        || 'Time_Elapsed: (\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)[\s\v]*$',
        ['mappers', 'reducers', 'elapsed']
    ) AS found
    FROM trial_log_lines
)
SELECT run_id, line_no,
       (row_number() OVER (PARTITION BY run_id ORDER BY line_no))::INTEGER AS iteration,
       found.mappers::INTEGER AS num_mappers,
       found.reducers::INTEGER AS num_reducers,
       found.elapsed::DOUBLE AS time_elapsed
FROM matched
WHERE found.mappers <> ''
