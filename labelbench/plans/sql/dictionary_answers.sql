-- Offline dictionary answer per labelled row: hyphenated key, else first name.
WITH d AS (
    SELECT lower(name) AS k, arg_min(label, name) AS label FROM dictionary GROUP BY lower(name)
),
p AS (SELECT record_id, CASE WHEN length(first_name) > 1 THEN lower(first_name) ELSE '' END AS f, CASE WHEN length(middle_name) > 1 THEN lower(middle_name) ELSE '' END AS mi FROM people),
answers AS (
    SELECT p.record_id,
        coalesce(h.label, fi.label, 'unknown') AS api_gender,
        CASE WHEN h.label IS NOT NULL THEN 'hyphen' WHEN fi.label IS NOT NULL THEN 'first' END AS via
    FROM p
    LEFT JOIN d h ON p.mi <> '' AND h.k = lower(p.f || '-' || p.mi)
    LEFT JOIN d fi ON fi.k = lower(p.f)
)
SELECT record_id, api_gender, via FROM answers
