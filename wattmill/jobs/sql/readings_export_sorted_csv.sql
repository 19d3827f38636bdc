SELECT row_number() OVER (
           ORDER BY "timestamp", id, house_id, household_id, plug_id, property, value NULLS LAST
       ) - 1 AS row_idx,
       row_idx // 1000000 + 1 AS file_no,
       *
FROM readings
