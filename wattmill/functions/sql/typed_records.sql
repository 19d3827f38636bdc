-- Adds the typed fields and a verdict to the relation raw_records.
SELECT * EXCLUDE (fields, integers),
       CASE
           WHEN record IS NULL OR len(record) < 7 THEN 'too_short'
           WHEN id IS NULL THEN 'bad_id'
           WHEN "timestamp" IS NULL THEN 'bad_timestamp'
           WHEN value IS NULL THEN 'bad_value'
           WHEN property IS NULL THEN 'bad_property'
           WHEN plug_id IS NULL THEN 'bad_plug_id'
           WHEN household_id IS NULL THEN 'bad_household_id'
           WHEN house_id IS NULL THEN 'bad_house_id'
           ELSE 'valid'
       END AS verdict
FROM (
    SELECT *,
           try_cast(integers[1] AS BIGINT) AS id,
           try_cast(integers[2] AS INTEGER) AS "timestamp",
           CASE WHEN regexp_full_match(
               fields[3], '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)'
           ) THEN try_cast(fields[3] AS FLOAT) END AS value,
           try_cast(integers[4] AS INTEGER) AS property,
           try_cast(integers[5] AS BIGINT) AS plug_id,
           try_cast(integers[6] AS BIGINT) AS household_id,
           try_cast(integers[7] AS BIGINT) AS house_id
    FROM (
        SELECT *,
               list_transform(
                   record[1:7], lambda field: regexp_replace(field, '^[\s\v]+|[\s\v]+$', '', 'g')
               ) AS fields,
               list_transform(fields, lambda field: regexp_extract(field, '^[+-]?\d+$')) AS integers
        FROM raw_records
    )
)
