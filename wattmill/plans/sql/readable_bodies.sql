WITH json_text AS (SELECT doc_id, body AS text FROM landed_docs)
SELECT doc_id, text FROM ${strict_json} WHERE is_strict AND regexp_matches(text, '^\s*\{')
