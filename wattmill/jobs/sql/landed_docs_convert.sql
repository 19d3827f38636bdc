WITH json_text AS (
    FROM ${body_members}
    WHERE regexp_full_match(name, '0|[1-9]\d{0,8}')
    QUALIFY place = max(place) OVER (PARTITION BY doc_id, name)
)
SELECT doc_id,
       count(record)::INTEGER AS n_records,
       (count(name) - count(record))::INTEGER AS n_dropped,
       coalesce(list(record ORDER BY name::INTEGER) FILTER (record IS NOT NULL), []) AS results
FROM ${readable_bodies} AS readable LEFT JOIN ${json_records} AS entries USING (doc_id)
GROUP BY doc_id
