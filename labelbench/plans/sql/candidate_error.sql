-- errorCoded of every grid candidate over all deduplicated rows of its provider.
WITH scored AS (
    SELECT DISTINCT record_id, provider, gender, CASE
        WHEN api_gender IN ('f', 'm') THEN api_gender
        WHEN provider IN ('gender_api', 'gender_api_full', 'namsor', 'genderize_io') AND api_gender = 'female' THEN 'f'
        WHEN provider IN ('gender_api', 'gender_api_full', 'namsor', 'genderize_io') AND api_gender = 'male' THEN 'm'
        WHEN provider IN ('name_api', 'name_api_full') AND api_gender = 'FEMALE' THEN 'f'
        WHEN provider IN ('name_api', 'name_api_full') AND api_gender = 'MALE' THEN 'm'
        WHEN provider = 'gender_guesser' AND api_gender IN ('female', 'mostly_female') THEN 'f'
        WHEN provider = 'gender_guesser' AND api_gender IN ('male', 'mostly_male') THEN 'm'
        ELSE 'u'
    END AS gender_infered,
        CASE
        WHEN provider IN ('gender_api', 'gender_api_full') THEN CAST(api_accuracy AS DOUBLE)
        WHEN provider IN ('name_api', 'name_api_full') THEN api_confidence
        WHEN provider = 'namsor' THEN abs(api_scale)
        WHEN provider = 'gender_guesser' THEN CASE
            WHEN api_gender IN ('male', 'female') THEN 1.0
            WHEN api_gender IN ('mostly_male', 'mostly_female') THEN 0.75
            ELSE 0.0 END
        WHEN provider = 'genderize_io' THEN coalesce(TRY_CAST(api_probability AS DOUBLE), 1.0)
    END AS s1,
        CASE
        WHEN provider IN ('gender_api', 'gender_api_full') THEN CAST(api_samples AS DOUBLE)
        WHEN provider = 'genderize_io' THEN coalesce(TRY_CAST(api_count AS DOUBLE), 1.0)
    END AS s2
    FROM evaluations
),
relabelled AS (
    SELECT g.provider, g.candidate_id, r.gender, CASE WHEN coalesce((g.t1 IS NOT NULL OR g.t2 IS NOT NULL)
                        AND (g.t1 IS NULL OR r.s1 < g.t1)
                        AND (g.t2 IS NULL OR r.s2 < g.t2), false)
             THEN 'u' ELSE r.gender_infered END AS gender_infered
    FROM threshold_grids g JOIN scored r ON r.provider = g.provider
),
cells AS (
    SELECT provider, candidate_id,
        count(*) FILTER (WHERE gender = 'f' AND gender_infered = 'f') AS ff,
        count(*) FILTER (WHERE gender = 'f' AND gender_infered = 'm') AS fm,
        count(*) FILTER (WHERE gender = 'f' AND gender_infered = 'u') AS fu,
        count(*) FILTER (WHERE gender = 'm' AND gender_infered = 'f') AS mf,
        count(*) FILTER (WHERE gender = 'm' AND gender_infered = 'm') AS mm,
        count(*) FILTER (WHERE gender = 'm' AND gender_infered = 'u') AS mu,
        count(*) FILTER (WHERE gender = 'u' AND gender_infered = 'f') AS uf,
        count(*) FILTER (WHERE gender = 'u' AND gender_infered = 'm') AS um,
        count(*) FILTER (WHERE gender = 'u' AND gender_infered = 'u') AS uu
    FROM relabelled
    GROUP BY provider, candidate_id
)
SELECT provider, candidate_id, CASE WHEN ff + fm + mf + mm + fu + mu = 0 THEN NULL ELSE CAST(fm + mf + fu + mu AS DOUBLE) / (ff + fm + mf + mm + fu + mu) END AS error
FROM cells
