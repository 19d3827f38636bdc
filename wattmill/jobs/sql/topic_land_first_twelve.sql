SELECT partition_id,
       (row_number() OVER (PARTITION BY partition_id ORDER BY msg_offset) - 1)::INTEGER AS idx,
       msg_offset, record
FROM ${checked_messages}
QUALIFY idx < 12
