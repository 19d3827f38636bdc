WITH verdicts AS (
    SELECT 'csv' AS source, verdict FROM ${checked_lines}
    UNION ALL SELECT 'topic', if(record IS NULL, 'undecodable', verdict) FROM ${checked_messages}
    UNION ALL SELECT 'docs', verdict FROM ${checked_documents}
)
SELECT source, verdict, count(*) AS n, n / sum(n) OVER (PARTITION BY source) AS share
FROM verdicts
GROUP BY source, verdict
