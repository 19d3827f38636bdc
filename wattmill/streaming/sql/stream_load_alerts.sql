SELECT partition_id, msg_offset, house_id, household_id, plug_id, "timestamp", value,
       p99 AS threshold
FROM ${valid_messages} JOIN ${plug_load_statistics} USING (house_id, household_id, plug_id)
WHERE n_loads >= 30 AND property = 1 AND isfinite(value) AND value > p99
