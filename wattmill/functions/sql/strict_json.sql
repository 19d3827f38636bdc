-- Adds is_strict to the relation json_text. DuckDB by itself also accepts NaN and trailing commas.
SELECT *,
       coalesce(json_valid(text) AND NOT regexp_matches(
           regexp_replace(text, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf'
       ), false) AS is_strict
FROM json_text
