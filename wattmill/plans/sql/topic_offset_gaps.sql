SELECT partition_id,
       msg_offset + 1 AS first_missing,
       next_offset - 1 AS last_missing,
       next_offset - msg_offset - 1 AS n_missing
FROM (
    SELECT *, lead(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset) AS next_offset
    FROM topic_messages
)
WHERE next_offset - msg_offset > 1
