WITH timed AS (
    SELECT *, epoch_us(date_trunc('second', sent_at)) // 1000000 AS sent,
           if(verdict = 'valid', sent - "timestamp", NULL) AS delay
    FROM ${checked_messages}
)
SELECT partition_id, floor(sent / 600)::BIGINT * 600 AS window_start,
       count(*) AS n_messages,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS n_bytes,
       count(*) FILTER (record IS NULL) AS n_undecodable,
       count(*) FILTER (record IS NOT NULL AND verdict <> 'valid') AS n_invalid,
       count(*) FILTER (delay > 3600) AS n_late,
       max(delay) AS max_delay_s,
       max(msg_offset) AS last_offset
FROM timed
GROUP BY ALL
