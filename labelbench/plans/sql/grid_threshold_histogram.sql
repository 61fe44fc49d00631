-- 20 equal bins of each provider's grid thresholds, all-zero candidates left out.
WITH g AS (
    SELECT provider, t1, t2 FROM threshold_grids
    WHERE NOT coalesce(t1 = 0 AND (t2 IS NULL OR t2 = 0), false)
),
vals AS (
    SELECT provider, 't1' AS threshold, t1 AS v FROM g WHERE t1 IS NOT NULL
    UNION ALL
    SELECT provider, 't2', t2 FROM g WHERE t2 IS NOT NULL
),
rng AS (
    SELECT provider, threshold,
        CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
        CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
    FROM vals GROUP BY provider, threshold
),
binned AS (
    SELECT vals.provider, vals.threshold, CASE
            WHEN least(greatest(CAST(floor((vals.v - rng.lo) / (rng.hi - rng.lo) * 20.0) AS INTEGER), 0), 19) > 0
                 AND vals.v < rng.lo + (rng.hi - rng.lo) * least(greatest(CAST(floor((vals.v - rng.lo) / (rng.hi - rng.lo) * 20.0) AS INTEGER), 0), 19) / 20.0
                THEN least(greatest(CAST(floor((vals.v - rng.lo) / (rng.hi - rng.lo) * 20.0) AS INTEGER), 0), 19) - 1
            WHEN least(greatest(CAST(floor((vals.v - rng.lo) / (rng.hi - rng.lo) * 20.0) AS INTEGER), 0), 19) < 19
                 AND vals.v >= rng.lo + (rng.hi - rng.lo) * (least(greatest(CAST(floor((vals.v - rng.lo) / (rng.hi - rng.lo) * 20.0) AS INTEGER), 0), 19) + 1) / 20.0
                THEN least(greatest(CAST(floor((vals.v - rng.lo) / (rng.hi - rng.lo) * 20.0) AS INTEGER), 0), 19) + 1
            ELSE least(greatest(CAST(floor((vals.v - rng.lo) / (rng.hi - rng.lo) * 20.0) AS INTEGER), 0), 19)
        END AS bin
    FROM vals JOIN rng USING (provider, threshold)
),
counts AS (SELECT provider, threshold, bin, count(*) AS n FROM binned GROUP BY ALL),
dense AS (SELECT rng.*, b.bin FROM rng, (SELECT CAST(range AS INTEGER) AS bin FROM range(20)) b)
SELECT d.provider, d.threshold, d.bin,
    d.lo + (d.hi - d.lo) * d.bin / 20.0 AS lower,
    CASE WHEN d.bin = 19 THEN d.hi ELSE d.lo + (d.hi - d.lo) * (d.bin + 1) / 20.0 END AS upper,
    coalesce(c.n, 0) AS count
FROM dense d LEFT JOIN counts c USING (provider, threshold, bin)
