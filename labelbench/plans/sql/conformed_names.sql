-- Labelled names with nulls in the five base columns replaced by ''.
SELECT record_id, coalesce(first_name, '') AS first_name, coalesce(middle_name, '') AS middle_name,
    coalesce(last_name, '') AS last_name, coalesce(full_name, '') AS full_name,
    coalesce(gender, '') AS gender, origin, loaded_at
FROM people
