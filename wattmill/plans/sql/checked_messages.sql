WITH json_text AS (SELECT *, try(decode(payload)) AS text FROM topic_messages),
raw_records AS ${json_records}
FROM ${typed_records}
