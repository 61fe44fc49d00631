-- errorCoded and errorCodedWithoutNA of gender_api over every pair of its
-- distinct grid thresholds, on rows it answered.
WITH prepared AS (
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
answered AS (SELECT * FROM prepared WHERE provider = 'gender_api' AND gender_infered IN ('f', 'm')),
pairs AS (
    SELECT DISTINCT a.t1, b.t2
    FROM (SELECT DISTINCT t1 FROM threshold_grids WHERE provider = 'gender_api') a,
         (SELECT DISTINCT t2 FROM threshold_grids WHERE provider = 'gender_api' AND t2 IS NOT NULL) b
),
relabelled AS (
    SELECT g.t1, g.t2, r.gender, CASE WHEN coalesce((g.t1 IS NOT NULL OR g.t2 IS NOT NULL)
                        AND (g.t1 IS NULL OR r.s1 < g.t1)
                        AND (g.t2 IS NULL OR r.s2 < g.t2), false)
             THEN 'u' ELSE r.gender_infered END AS gender_infered
    FROM pairs g, answered r
),
cells AS (SELECT t1, t2, count(*) FILTER (WHERE gender = 'f' AND gender_infered = 'f') AS ff,
        count(*) FILTER (WHERE gender = 'f' AND gender_infered = 'm') AS fm,
        count(*) FILTER (WHERE gender = 'f' AND gender_infered = 'u') AS fu,
        count(*) FILTER (WHERE gender = 'm' AND gender_infered = 'f') AS mf,
        count(*) FILTER (WHERE gender = 'm' AND gender_infered = 'm') AS mm,
        count(*) FILTER (WHERE gender = 'm' AND gender_infered = 'u') AS mu FROM relabelled GROUP BY t1, t2)
SELECT p.t1 AS accuracy, p.t2 AS samples,
    CASE WHEN c.ff + c.fm + c.mf + c.mm + c.fu + c.mu = 0 THEN NULL ELSE CAST(c.fm + c.mf + c.fu + c.mu AS DOUBLE) / (c.ff + c.fm + c.mf + c.mm + c.fu + c.mu) END AS error_with_unknown,
    CASE WHEN c.ff + c.fm + c.mf + c.mm = 0 THEN NULL ELSE CAST(c.fm + c.mf AS DOUBLE) / (c.ff + c.fm + c.mf + c.mm) END AS error_without_unknown
FROM pairs p LEFT JOIN cells c ON c.t1 = p.t1 AND c.t2 = p.t2
