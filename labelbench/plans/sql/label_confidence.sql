-- gender_guesser's confidence from its answer label (copies kept).
SELECT record_id, provider,
    CASE WHEN api_gender IN ('male', 'female') THEN 1.0
         WHEN api_gender IN ('mostly_male', 'mostly_female') THEN 0.75
         ELSE 0.0 END AS s1
FROM evaluations
WHERE provider = 'gender_guesser'
