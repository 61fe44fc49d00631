-- Raw labelled names exactly as stored.
SELECT record_id, first_name, middle_name, last_name, full_name, gender, origin FROM people
