SELECT doc_id,
       min(doc_id) OVER copies AS original_id,
       count(*) OVER copies AS n_copies,
       len(results)::INTEGER AS n_records
FROM reading_docs
WHERE len(results) > 0
WINDOW copies AS (PARTITION BY results)
QUALIFY doc_id <> original_id
