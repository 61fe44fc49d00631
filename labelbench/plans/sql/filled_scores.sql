-- genderize_io probability and count as doubles, missing as 1.0 (copies kept).
SELECT record_id, provider,
    coalesce(TRY_CAST(api_probability AS DOUBLE), 1.0) AS s1,
    coalesce(TRY_CAST(api_count AS DOUBLE), 1.0) AS s2
FROM evaluations
WHERE provider = 'genderize_io'
