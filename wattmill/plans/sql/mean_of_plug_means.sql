SELECT count(*) AS n_plugs,
       avg("work") AS avg_work,
       avg("load") AS avg_load,
       avg("work") FILTER (isfinite("work")) AS finite_avg_work,
       avg("load") FILTER (isfinite("load")) AS finite_avg_load
FROM ${plug_averages}
