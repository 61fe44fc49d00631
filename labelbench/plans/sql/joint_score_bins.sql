-- Joint 20 x 20 bins of the two prepared scores of the two-score providers,
-- overall and per truth class, with both marginals (the other bin null), on
-- rows with known truth, an f/m prediction and both scores present.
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
known AS (
    SELECT * FROM scored
    WHERE provider IN ('gender_api', 'gender_api_full', 'genderize_io')
      AND gender IN ('f', 'm') AND gender_infered IN ('f', 'm')
      AND s1 IS NOT NULL AND s2 IS NOT NULL
),
vals AS (
    SELECT provider, 'all' AS truth, s1, s2 FROM known
    UNION ALL SELECT provider, gender, s1, s2 FROM known
),
rng AS (
    SELECT provider, truth,
        CASE WHEN min(s1) = max(s1) THEN min(s1) - 0.5 ELSE min(s1) END AS lo1,
        CASE WHEN min(s1) = max(s1) THEN max(s1) + 0.5 ELSE max(s1) END AS hi1,
        CASE WHEN min(s2) = max(s2) THEN min(s2) - 0.5 ELSE min(s2) END AS lo2,
        CASE WHEN min(s2) = max(s2) THEN max(s2) + 0.5 ELSE max(s2) END AS hi2
    FROM vals GROUP BY provider, truth
),
binned AS (
    SELECT vals.provider, vals.truth,
        CASE
            WHEN least(greatest(CAST(floor((vals.s1 - rng.lo1) / (rng.hi1 - rng.lo1) * 20.0) AS INTEGER), 0), 19) > 0
                 AND vals.s1 < rng.lo1 + (rng.hi1 - rng.lo1) * least(greatest(CAST(floor((vals.s1 - rng.lo1) / (rng.hi1 - rng.lo1) * 20.0) AS INTEGER), 0), 19) / 20.0
                THEN least(greatest(CAST(floor((vals.s1 - rng.lo1) / (rng.hi1 - rng.lo1) * 20.0) AS INTEGER), 0), 19) - 1
            WHEN least(greatest(CAST(floor((vals.s1 - rng.lo1) / (rng.hi1 - rng.lo1) * 20.0) AS INTEGER), 0), 19) < 19
                 AND vals.s1 >= rng.lo1 + (rng.hi1 - rng.lo1) * (least(greatest(CAST(floor((vals.s1 - rng.lo1) / (rng.hi1 - rng.lo1) * 20.0) AS INTEGER), 0), 19) + 1) / 20.0
                THEN least(greatest(CAST(floor((vals.s1 - rng.lo1) / (rng.hi1 - rng.lo1) * 20.0) AS INTEGER), 0), 19) + 1
            ELSE least(greatest(CAST(floor((vals.s1 - rng.lo1) / (rng.hi1 - rng.lo1) * 20.0) AS INTEGER), 0), 19)
        END AS bin1,
        CASE
            WHEN least(greatest(CAST(floor((vals.s2 - rng.lo2) / (rng.hi2 - rng.lo2) * 20.0) AS INTEGER), 0), 19) > 0
                 AND vals.s2 < rng.lo2 + (rng.hi2 - rng.lo2) * least(greatest(CAST(floor((vals.s2 - rng.lo2) / (rng.hi2 - rng.lo2) * 20.0) AS INTEGER), 0), 19) / 20.0
                THEN least(greatest(CAST(floor((vals.s2 - rng.lo2) / (rng.hi2 - rng.lo2) * 20.0) AS INTEGER), 0), 19) - 1
            WHEN least(greatest(CAST(floor((vals.s2 - rng.lo2) / (rng.hi2 - rng.lo2) * 20.0) AS INTEGER), 0), 19) < 19
                 AND vals.s2 >= rng.lo2 + (rng.hi2 - rng.lo2) * (least(greatest(CAST(floor((vals.s2 - rng.lo2) / (rng.hi2 - rng.lo2) * 20.0) AS INTEGER), 0), 19) + 1) / 20.0
                THEN least(greatest(CAST(floor((vals.s2 - rng.lo2) / (rng.hi2 - rng.lo2) * 20.0) AS INTEGER), 0), 19) + 1
            ELSE least(greatest(CAST(floor((vals.s2 - rng.lo2) / (rng.hi2 - rng.lo2) * 20.0) AS INTEGER), 0), 19)
        END AS bin2
    FROM vals JOIN rng USING (provider, truth)
),
cells AS (SELECT provider, truth, bin1, bin2, count(*) AS n FROM binned GROUP BY ALL),
b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(20))
SELECT r.provider, r.truth, b1.bin AS bin1, b2.bin AS bin2, coalesce(c.n, 0) AS count
FROM rng r CROSS JOIN b b1 CROSS JOIN b b2
LEFT JOIN cells c ON c.provider = r.provider AND c.truth = r.truth AND c.bin1 = b1.bin AND c.bin2 = b2.bin
UNION ALL
SELECT r.provider, r.truth, b1.bin, CAST(NULL AS INTEGER),
    coalesce((SELECT sum(n) FROM cells c WHERE c.provider = r.provider AND c.truth = r.truth AND c.bin1 = b1.bin), 0)
FROM rng r CROSS JOIN b b1
UNION ALL
SELECT r.provider, r.truth, CAST(NULL AS INTEGER), b2.bin,
    coalesce((SELECT sum(n) FROM cells c WHERE c.provider = r.provider AND c.truth = r.truth AND c.bin2 = b2.bin), 0)
FROM rng r CROSS JOIN b b2
