-- One row per lookup key with a successful response: the latest successful
-- body (ties to the greater body), decoded into typed fields.
WITH r AS (SELECT *, CASE
        WHEN body IS NULL THEN 'null'
        WHEN body = '' THEN 'empty'
        WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'malformed'
        WHEN list_contains(json_keys(body), 'errmsg') THEN 'errmsg'
    END IS NULL AS ok FROM responses),
best AS (
    SELECT provider, query_name, query_surname, body, fetched_at,
        row_number() OVER (PARTITION BY provider, query_name, query_surname
                           ORDER BY fetched_at DESC, body DESC) AS rn
    FROM r WHERE ok
)
SELECT provider, query_name, query_surname,
    json_extract_string(body, '$.gender') AS gender,
    TRY_CAST(json_extract_string(body, '$.samples') AS BIGINT) AS samples,
    TRY_CAST(json_extract_string(body, '$.accuracy') AS BIGINT) AS accuracy,
    json_extract_string(body, '$.duration') AS duration,
    TRY_CAST(json_extract_string(body, '$.confidence') AS DOUBLE) AS confidence,
    TRY_CAST(json_extract_string(body, '$.scale') AS DOUBLE) AS scale,
    TRY_CAST(json_extract_string(body, '$.probability') AS DOUBLE) AS probability,
    TRY_CAST(json_extract_string(body, '$.count') AS DOUBLE) AS count,
    json_extract_string(body, '$.firstName') AS first_name,
    json_extract_string(body, '$.lastName') AS last_name,
    fetched_at
FROM best WHERE rn = 1
