-- Variants a lookup may try per labelled row.
WITH p AS (SELECT record_id, CASE WHEN length(first_name) > 1 THEN lower(first_name) ELSE '' END AS f, CASE WHEN length(middle_name) > 1 THEN lower(middle_name) ELSE '' END AS mi FROM people)
SELECT record_id, 0 AS pos, f || ' ' || mi AS variant FROM p WHERE mi <> ''
UNION ALL
SELECT record_id, 1, f || '-' || mi FROM p WHERE mi <> ''
UNION ALL
SELECT record_id, 2, f FROM p
