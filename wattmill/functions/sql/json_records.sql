-- Adds the elements of each JSON array of the relation json_text. Elements may nest two levels.
SELECT *,
       CASE WHEN is_strict AND regexp_matches(text, '^\s*\[') THEN list_transform(
           regexp_extract_all(
               regexp_replace(text, '^\s*\[', ''),
               replace(
                   'S|[\w.+-]+|[\[{](?:S|[^"\[\]{}]|[\[{](?:S|[^"\[\]{}])*[\]}])*[\]}]',
                   'S', '"(?:[^"\\]|\\.)*"'
               )
           ),
           lambda item: if(item[1] = '"', item::JSON ->> '$', nullif(item, 'null'))
       ) END AS record
FROM ${strict_json}
