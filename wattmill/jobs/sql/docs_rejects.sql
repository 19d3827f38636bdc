SELECT doc_id, pos,
       if(verdict = 'too_short', verdict, 'bad_field') AS reason,
       if(verdict = 'too_short', NULL, verdict[5:]) AS bad_field,
       record
FROM ${checked_documents}
WHERE verdict <> 'valid'
UNION ALL
SELECT doc_id, -1, 'no_results', NULL, NULL FROM reading_docs WHERE results IS NULL
