SELECT partition_id, msg_offset, sent_at, record IS NOT NULL AS landed, record
FROM ${checked_messages}
