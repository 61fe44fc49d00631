-- 20 equal bins of each prepared score, overall and per truth class, on rows
-- with known truth and an f/m prediction.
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
known AS (SELECT * FROM scored WHERE gender IN ('f', 'm') AND gender_infered IN ('f', 'm')),
vals AS (
    SELECT provider, 's1' AS score, 'all' AS truth, s1 AS v FROM known WHERE s1 IS NOT NULL
    UNION ALL SELECT provider, 's1', gender, s1 FROM known WHERE s1 IS NOT NULL
    UNION ALL SELECT provider, 's2', 'all', s2 FROM known WHERE s2 IS NOT NULL
    UNION ALL SELECT provider, 's2', gender, s2 FROM known WHERE s2 IS NOT NULL
),
rng AS (
    SELECT provider, score, truth,
        CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
        CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
    FROM vals GROUP BY provider, score, truth
),
binned AS (
    SELECT vals.provider, vals.score, vals.truth, CASE
            WHEN least(greatest(CAST(floor((vals.v - rng.lo) / (rng.hi - rng.lo) * 20.0) AS INTEGER), 0), 19) > 0
                 AND vals.v < rng.lo + (rng.hi - rng.lo) * least(greatest(CAST(floor((vals.v - rng.lo) / (rng.hi - rng.lo) * 20.0) AS INTEGER), 0), 19) / 20.0
                THEN least(greatest(CAST(floor((vals.v - rng.lo) / (rng.hi - rng.lo) * 20.0) AS INTEGER), 0), 19) - 1
            WHEN least(greatest(CAST(floor((vals.v - rng.lo) / (rng.hi - rng.lo) * 20.0) AS INTEGER), 0), 19) < 19
                 AND vals.v >= rng.lo + (rng.hi - rng.lo) * (least(greatest(CAST(floor((vals.v - rng.lo) / (rng.hi - rng.lo) * 20.0) AS INTEGER), 0), 19) + 1) / 20.0
                THEN least(greatest(CAST(floor((vals.v - rng.lo) / (rng.hi - rng.lo) * 20.0) AS INTEGER), 0), 19) + 1
            ELSE least(greatest(CAST(floor((vals.v - rng.lo) / (rng.hi - rng.lo) * 20.0) AS INTEGER), 0), 19)
        END AS bin
    FROM vals JOIN rng USING (provider, score, truth)
),
counts AS (SELECT provider, score, truth, bin, count(*) AS n FROM binned GROUP BY ALL),
dense AS (SELECT rng.*, b.bin FROM rng, (SELECT CAST(range AS INTEGER) AS bin FROM range(20)) b)
SELECT d.provider, d.score, d.truth, d.bin,
    d.lo + (d.hi - d.lo) * d.bin / 20.0 AS lower,
    CASE WHEN d.bin = 19 THEN d.hi ELSE d.lo + (d.hi - d.lo) * (d.bin + 1) / 20.0 END AS upper,
    coalesce(c.n, 0) AS count
FROM dense d LEFT JOIN counts c USING (provider, score, truth, bin)
