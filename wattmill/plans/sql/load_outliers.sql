WITH scored AS (
    SELECT house_id, household_id, plug_id, id, "timestamp", value,
           (watts - mean_load) / sd_load AS z
    FROM ${loads} JOIN ${plug_load_statistics} USING (house_id, household_id, plug_id)
    WHERE min_load < max_load
)
FROM ${normal_probabilities} WHERE cdf > 0.99
