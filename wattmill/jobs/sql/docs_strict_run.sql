WITH counts AS (
    SELECT (SELECT count(*) FROM reading_docs) AS n_docs,
           (SELECT count(*) FROM reading_docs WHERE results IS NULL) AS n_docs_without_results,
           (SELECT count(*) FROM ${checked_documents}) AS n_records,
           (SELECT count(*) FROM ${docs_rejects} WHERE pos >= 0) AS n_invalid,
           count(*) AS n_plugs,
           count(*) FILTER ("work" IS NULL OR "load" IS NULL) AS n_incomplete_plugs
    FROM ${docs_plug_averages}
)
SELECT *, n_plugs > 0 AND n_docs_without_results + n_invalid + n_incomplete_plugs = 0 AS saved
FROM counts
