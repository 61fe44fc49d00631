-- Every labelled row of people plus distinct evaluated records, with their origin.
SELECT record_id, first_name, middle_name, last_name, full_name, gender, origin, 'people' AS source
FROM people
UNION ALL
SELECT *, 'evaluations' FROM (
    SELECT DISTINCT record_id, first_name, middle_name, last_name, full_name, gender, origin
    FROM evaluations
)
