SELECT doc_id,
       row_number() OVER (ORDER BY doc_id) - 1 AS doc_idx,
       coalesce(len(results), 0) AS n_records,
       (sum(n_records) OVER (ORDER BY doc_id))::BIGINT AS running_total
FROM reading_docs
