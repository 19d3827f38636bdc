WITH raw_records AS (
    SELECT doc_id, (generate_subscripts(results, 1) - 1)::INTEGER AS pos, unnest(results) AS record
    FROM reading_docs
)
FROM ${typed_records}
