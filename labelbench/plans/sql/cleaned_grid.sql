-- The user grid rounded half to even to 6 places, repeats and all-zero
-- candidates dropped, renumbered, with the all-zero candidate appended.
WITH r AS (
    SELECT provider, candidate_id,
        round_even(t1, 6) AS t1, round_even(t2, 6) AS t2
    FROM threshold_grids
),
z AS (
    SELECT *, coalesce(t1 = 0 AND (t2 IS NULL OR t2 = 0), false) AS is_zero FROM r
),
firsts AS (
    SELECT provider, t1, t2, min(candidate_id) AS first_id
    FROM z WHERE NOT is_zero
    GROUP BY provider, t1, t2
),
kept AS (
    SELECT provider,
        CAST(row_number() OVER (PARTITION BY provider ORDER BY first_id) - 1 AS INTEGER) AS candidate_id,
        t1, t2, false AS is_default
    FROM firsts
),
sizes AS (SELECT provider, count(*) AS n FROM kept GROUP BY provider),
providers AS (SELECT DISTINCT provider FROM threshold_grids)
SELECT * FROM kept
UNION ALL
SELECT p.provider, CAST(coalesce(s.n, 0) AS INTEGER), 0.0,
    CASE WHEN p.provider IN ('gender_api', 'gender_api_full', 'genderize_io') THEN 0.0 END, true
FROM providers p LEFT JOIN sizes s ON s.provider = p.provider
