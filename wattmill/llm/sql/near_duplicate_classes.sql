WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), grams AS (
    SELECT doc_id, string_agg(word, ' ') OVER five AS gram FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER five = 5
    UNION
    SELECT doc_id, '' FROM worded WHERE len(words) = 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n_grams FROM grams
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (gram)
    GROUP BY a.doc_id, b.doc_id, a.n_grams, b.n_grams
    HAVING 5 * count(*) >= 4 * (a.n_grams + b.n_grams - count(*))
), reached AS (
    FROM links
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
), degrees AS (
    SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id
)
SELECT doc_id, min(other) AS class_id, count(*) AS class_size, n_links
FROM reached JOIN degrees USING (doc_id)
GROUP BY doc_id, n_links
