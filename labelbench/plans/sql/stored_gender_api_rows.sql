-- gender_api's stored evaluated rows (copies kept) with its spec's score
-- columns, in order, read as doubles.
WITH spec AS (SELECT * FROM provider_specs WHERE provider = 'gender_api'),
scored AS (
    SELECT e.*, s.score_columns[1] AS c1, s.score_columns[2] AS c2
    FROM evaluations e, spec s
    WHERE e.provider = 'gender_api'
)
SELECT record_id, provider, origin, first_name, middle_name, last_name, full_name, gender,
    api_gender,
    CASE c1
        WHEN 'api_accuracy' THEN TRY_CAST(api_accuracy AS DOUBLE)
        WHEN 'api_samples' THEN TRY_CAST(api_samples AS DOUBLE)
        WHEN 'api_confidence' THEN TRY_CAST(api_confidence AS DOUBLE)
        WHEN 'api_scale' THEN TRY_CAST(api_scale AS DOUBLE)
        WHEN 'api_probability' THEN TRY_CAST(api_probability AS DOUBLE)
        WHEN 'api_count' THEN TRY_CAST(api_count AS DOUBLE)
    END AS score1,
    CASE c2
        WHEN 'api_accuracy' THEN TRY_CAST(api_accuracy AS DOUBLE)
        WHEN 'api_samples' THEN TRY_CAST(api_samples AS DOUBLE)
        WHEN 'api_confidence' THEN TRY_CAST(api_confidence AS DOUBLE)
        WHEN 'api_scale' THEN TRY_CAST(api_scale AS DOUBLE)
        WHEN 'api_probability' THEN TRY_CAST(api_probability AS DOUBLE)
        WHEN 'api_count' THEN TRY_CAST(api_count AS DOUBLE)
    END AS score2,
    evaluated_at
FROM scored
