-- gender_api evaluated from its provider_specs row alone: the label lists give
-- the untuned label, the listed score columns (in order) are read as doubles.
WITH spec AS (SELECT * FROM provider_specs WHERE provider = 'gender_api'),
scored AS (
    SELECT e.*, s.female_labels, s.male_labels,
        s.score_columns[1] AS c1, s.score_columns[2] AS c2
    FROM evaluations e, spec s
    WHERE e.provider = 'gender_api'
)
SELECT record_id, provider, gender,
    CASE
        WHEN list_contains(female_labels, api_gender) THEN 'f'
        WHEN list_contains(male_labels, api_gender) THEN 'm'
        WHEN api_gender IN ('f', 'm') THEN api_gender
        ELSE 'u'
    END AS gender_infered,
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
    END AS score2
FROM scored
