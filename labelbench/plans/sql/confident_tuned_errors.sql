-- Wrong answers of each provider under its bounded-mistakes final thresholds,
-- ranked by the first score, highest first (null last, ties by id).
WITH prepared AS (
    SELECT DISTINCT record_id, provider, first_name, last_name, full_name, gender, CASE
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
    FROM threshold_grids g JOIN prepared r ON r.provider = g.provider
    WHERE r.gender IS DISTINCT FROM 'u'
),
cells AS (
    SELECT provider, candidate_id, count(*) FILTER (WHERE gender = 'f' AND gender_infered = 'f') AS ff,
        count(*) FILTER (WHERE gender = 'f' AND gender_infered = 'm') AS fm,
        count(*) FILTER (WHERE gender = 'f' AND gender_infered = 'u') AS fu,
        count(*) FILTER (WHERE gender = 'm' AND gender_infered = 'f') AS mf,
        count(*) FILTER (WHERE gender = 'm' AND gender_infered = 'm') AS mm,
        count(*) FILTER (WHERE gender = 'm' AND gender_infered = 'u') AS mu
    FROM relabelled GROUP BY provider, candidate_id
),
metrics AS (
    SELECT g.provider, g.candidate_id, g.t1, g.t2,
        CASE WHEN c.ff + c.fm + c.mf + c.mm + c.fu + c.mu = 0 THEN NULL ELSE CAST(c.fm + c.mf + c.fu + c.mu AS DOUBLE) / (c.ff + c.fm + c.mf + c.mm + c.fu + c.mu) END AS ewu, CASE WHEN c.ff + c.fm + c.mf + c.mm = 0 THEN NULL ELSE CAST(c.fm + c.mf AS DOUBLE) / (c.ff + c.fm + c.mf + c.mm) END AS ewo, CASE WHEN c.ff + c.fm + c.mf + c.mm + c.fu + c.mu = 0 THEN NULL ELSE CAST(c.fu + c.mu AS DOUBLE) / (c.ff + c.fm + c.mf + c.mm + c.fu + c.mu) END AS eu, CASE WHEN c.ff + c.fm + c.mf + c.mm + 0.2e0 * (c.fu + c.mu) = 0 THEN NULL ELSE (c.fm + c.mf + 0.2e0 * (c.fu + c.mu)) / (c.ff + c.fm + c.mf + c.mm + 0.2e0 * (c.fu + c.mu)) END AS we
    FROM threshold_grids g LEFT JOIN cells c ON c.provider = g.provider AND c.candidate_id = g.candidate_id
),
objectives AS (
    SELECT 'bounded_mistakes' AS benchmark, provider, candidate_id, t1, t2, ewu AS error,
        coalesce(ewo < 0.05e0, false) AS feasible FROM metrics
    UNION ALL
    SELECT 'bounded_abstention', provider, candidate_id, t1, t2, ewo, coalesce(eu < 0.25e0, false) FROM metrics
    UNION ALL
    SELECT 'weighted', provider, candidate_id, t1, t2, we, true FROM metrics
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY benchmark, provider
                                 ORDER BY feasible DESC, error ASC NULLS LAST, candidate_id) AS rn
    FROM objectives
),
models AS (
    SELECT benchmark, provider,
        CASE WHEN feasible THEN candidate_id END AS candidate_id,
        CASE WHEN feasible THEN t1 END AS t1,
        CASE WHEN feasible THEN t2 END AS t2,
        CASE WHEN feasible THEN error ELSE 1.0 END AS error,
        feasible
    FROM ranked WHERE rn = 1
),
applied AS (
    SELECT g.benchmark, r.record_id, r.provider, r.first_name, r.last_name, r.full_name, r.s1, r.gender, CASE WHEN coalesce((g.t1 IS NOT NULL OR g.t2 IS NOT NULL)
                        AND (g.t1 IS NULL OR r.s1 < g.t1)
                        AND (g.t2 IS NULL OR r.s2 < g.t2), false)
             THEN 'u' ELSE r.gender_infered END AS gender_infered
    FROM models g JOIN prepared r ON r.provider = g.provider
    WHERE g.feasible
)
SELECT provider, record_id, first_name, last_name, full_name, gender, gender_infered, s1,
    row_number() OVER (PARTITION BY provider ORDER BY s1 DESC NULLS LAST, record_id) AS rank
FROM applied
WHERE benchmark = 'bounded_mistakes'
  AND ((gender = 'f' AND gender_infered = 'm') OR (gender = 'm' AND gender_infered = 'f'))
