-- Cleaned parts joined by spaces, double spaces replaced once, untrimmed.
SELECT record_id,
    replace(CASE WHEN length(first_name) > 1 THEN lower(first_name) ELSE '' END || ' ' || CASE WHEN length(middle_name) > 1 THEN lower(middle_name) ELSE '' END || ' ' || CASE WHEN length(last_name) > 1 THEN lower(last_name) ELSE '' END, '  ', ' ') AS built_full_name
FROM people
