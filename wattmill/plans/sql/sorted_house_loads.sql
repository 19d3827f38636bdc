SELECT house_id, list(value ORDER BY value) AS loads FROM ${loads} GROUP BY house_id
