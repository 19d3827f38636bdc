-- Adds the CSV fields of each line of the relation csv_text.
SELECT *,
       CASE WHEN line = '' THEN []::VARCHAR[] ELSE list_transform(
           regexp_extract_all(',' || line, ',(?:"(?:[^"]|"")*"?)?[^,]*'),
           lambda field: CASE
               WHEN field[2] = '"'
               THEN replace(regexp_extract(field, '^,"((?:[^"]|"")*)', 1), '""', '"')
                    || regexp_replace(field, '^,"(?:[^"]|"")*"?', '')
               ELSE field[2:]
           END
       ) END AS record
FROM csv_text
