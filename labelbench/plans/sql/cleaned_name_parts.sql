-- Name parts lower-cased when longer than one character, else ''.
SELECT record_id, CASE WHEN length(first_name) > 1 THEN lower(first_name) ELSE '' END AS first_clean, CASE WHEN length(middle_name) > 1 THEN lower(middle_name) ELSE '' END AS middle_clean,
    CASE WHEN length(last_name) > 1 THEN lower(last_name) ELSE '' END AS last_clean
FROM people
