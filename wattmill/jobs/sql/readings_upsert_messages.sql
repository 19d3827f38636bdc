WITH winners AS (
    SELECT id, "timestamp", value, property, plug_id, household_id, house_id
    FROM ${valid_messages}
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY sent_at DESC, partition_id DESC, msg_offset DESC
    ) = 1
)
SELECT *, 'kept' AS action FROM readings ANTI JOIN winners USING (id)
UNION ALL
SELECT *, if(id IN (SELECT id FROM readings), 'updated', 'inserted') FROM winners
