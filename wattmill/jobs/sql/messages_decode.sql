SELECT partition_id, msg_offset, id, "timestamp", value, property, plug_id, household_id, house_id
FROM ${valid_messages}
