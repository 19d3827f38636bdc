-- A threshold whose split no longer changes stays where it is, so all twenty moves can be made.
WITH RECURSIVE moves AS (
    SELECT house_id, household_id, plug_id,
           list(watts) AS loads, avg(watts) AS threshold, 0 AS n_moves
    FROM ${loads}
    GROUP BY house_id, household_id, plug_id
    HAVING min(watts) < max(watts)
    UNION ALL
    SELECT house_id, household_id, plug_id, loads,
           (list_avg(list_filter(loads, lambda watts: watts <= threshold))
            + list_avg(list_filter(loads, lambda watts: watts > threshold))) / 2,
           n_moves + 1
    FROM moves
    WHERE n_moves < 20
)
SELECT house_id, household_id, plug_id, threshold,
       list_avg(list_filter(loads, lambda watts: watts <= threshold)) AS standby_load,
       list_avg(list_filter(loads, lambda watts: watts > threshold)) AS running_load,
       len(list_filter(loads, lambda watts: watts > threshold)) / len(loads) AS running_share
FROM moves
WHERE n_moves = 20
