-- Dense 3x3 truth-by-prediction counts per provider, copies counted once.
WITH rows AS (
    SELECT DISTINCT record_id, provider, gender, CASE
        WHEN api_gender IN ('f', 'm') THEN api_gender
        WHEN provider IN ('gender_api', 'gender_api_full', 'namsor', 'genderize_io') AND api_gender = 'female' THEN 'f'
        WHEN provider IN ('gender_api', 'gender_api_full', 'namsor', 'genderize_io') AND api_gender = 'male' THEN 'm'
        WHEN provider IN ('name_api', 'name_api_full') AND api_gender = 'FEMALE' THEN 'f'
        WHEN provider IN ('name_api', 'name_api_full') AND api_gender = 'MALE' THEN 'm'
        WHEN provider = 'gender_guesser' AND api_gender IN ('female', 'mostly_female') THEN 'f'
        WHEN provider = 'gender_guesser' AND api_gender IN ('male', 'mostly_male') THEN 'm'
        ELSE 'u'
    END AS gender_infered
    FROM evaluations
)
SELECT provider,
        count(*) FILTER (WHERE gender = 'f' AND gender_infered = 'f') AS ff,
        count(*) FILTER (WHERE gender = 'f' AND gender_infered = 'm') AS fm,
        count(*) FILTER (WHERE gender = 'f' AND gender_infered = 'u') AS fu,
        count(*) FILTER (WHERE gender = 'm' AND gender_infered = 'f') AS mf,
        count(*) FILTER (WHERE gender = 'm' AND gender_infered = 'm') AS mm,
        count(*) FILTER (WHERE gender = 'm' AND gender_infered = 'u') AS mu,
        count(*) FILTER (WHERE gender = 'u' AND gender_infered = 'f') AS uf,
        count(*) FILTER (WHERE gender = 'u' AND gender_infered = 'm') AS um,
        count(*) FILTER (WHERE gender = 'u' AND gender_infered = 'u') AS uu
FROM rows
GROUP BY provider
