WITH words AS (
    SELECT unnest(string_split(
        regexp_replace(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n', ' ', 'g'), ' '
    )) AS word
    FROM documents
    WHERE text <> ''
)
SELECT word, count(*) AS n FROM words GROUP BY word
