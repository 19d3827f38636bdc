SELECT house_id, household_id, plug_id, property, id, "timestamp", value, sent_at
FROM ${valid_messages}
WHERE property IN (0, 1) AND isfinite(value)
QUALIFY row_number() OVER (
    PARTITION BY house_id, household_id, plug_id, property
    ORDER BY "timestamp" DESC, sent_at DESC, partition_id DESC, msg_offset DESC
) = 1
