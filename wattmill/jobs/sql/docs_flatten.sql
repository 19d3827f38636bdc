SELECT doc_id, pos, id, "timestamp", value, property, plug_id, household_id, house_id
FROM ${checked_documents}
WHERE verdict = 'valid'
