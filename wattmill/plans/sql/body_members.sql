-- Members may nest three levels.
SELECT doc_id, generate_subscripts(found, 1) AS place,
       unnest(found).name::JSON ->> '$' AS name, unnest(found).text AS text
FROM (
    SELECT doc_id, regexp_extract_all(
        text,
        replace(
            '(S)\s*:\s*(S|[\w.+-]+|[\[{](?:S|[^"\[\]{}]|[\[{](?:S|[^"\[\]{}]'
            || '|[\[{](?:S|[^"\[\]{}])*[\]}])*[\]}])*[\]}])',
            'S', '"(?:[^"\\]|\\.)*"'
        ),
        ['name', 'text']
    ) AS found
    FROM ${readable_bodies}
)
