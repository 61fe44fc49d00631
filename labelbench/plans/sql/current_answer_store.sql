-- One row per lookup key with a successful response: the latest successful
-- body (ties to the greater body), all rows and failed rows counted.
WITH r AS (SELECT *, CASE
        WHEN body IS NULL THEN 'null'
        WHEN body = '' THEN 'empty'
        WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'malformed'
        WHEN list_contains(json_keys(body), 'errmsg') THEN 'errmsg'
    END IS NULL AS ok FROM responses),
counts AS (
    SELECT provider, query_name, query_surname, count(*) AS n_rows, count(*) FILTER (WHERE NOT ok) AS n_failed
    FROM r GROUP BY provider, query_name, query_surname
),
best AS (
    SELECT provider, query_name, query_surname, body, fetched_at,
        row_number() OVER (PARTITION BY provider, query_name, query_surname
                           ORDER BY fetched_at DESC, body DESC) AS rn
    FROM r WHERE ok
)
SELECT b.provider, b.query_name, b.query_surname, b.body, b.fetched_at, c.n_rows, c.n_failed
FROM best b JOIN counts c USING (provider, query_name, query_surname)
WHERE b.rn = 1
