-- Labelled rows answered, failed and missing per provider.
WITH p AS (
    SELECT record_id, CASE WHEN length(first_name) > 1 THEN lower(first_name) ELSE '' END AS f, CASE WHEN length(middle_name) > 1 THEN lower(middle_name) ELSE '' END AS mi, CASE WHEN length(last_name) > 1 THEN lower(last_name) ELSE '' END AS la,
        full_name, origin, coalesce(first_name, '') AS first_name, coalesce(middle_name, '') AS middle_name,
        coalesce(last_name, '') AS last_name, coalesce(full_name, '') AS full_name_c, coalesce(gender, '') AS gender
    FROM people
),
prov(provider, mode, title) AS (
    VALUES ('gender_api', 'first', false), ('name_api', 'first', true), ('namsor', 'first_last', false),
           ('genderize_io', 'first', false), ('gender_api_full', 'full', false), ('name_api_full', 'full', true)
),
variants AS (
    SELECT record_id, 0 AS pos, 1 AS rnd, f || ' ' || mi AS v FROM p WHERE mi <> ''
    UNION ALL SELECT record_id, 1, 1, f || '-' || mi FROM p WHERE mi <> ''
    UNION ALL SELECT record_id, 2, CASE WHEN mi <> '' THEN 2 ELSE 1 END, f FROM p
),
raw_keys AS (
    SELECT x.record_id, prov.provider, x.pos, x.rnd, x.v, CASE WHEN prov.mode = 'first_last' THEN p.la ELSE '' END AS query_surname, prov.title
    FROM variants x JOIN p USING (record_id) CROSS JOIN prov WHERE prov.mode <> 'full'
    UNION ALL
    SELECT p.record_id, prov.provider, -1, 1, p.full_name, '', prov.title
    FROM p CROSS JOIN prov WHERE prov.mode = 'full'
),
keys AS (
    SELECT record_id, provider, pos, rnd, query_surname,
        CASE WHEN title THEN CASE WHEN v IS NULL THEN NULL ELSE array_to_string(list_transform(generate_series(1, length(v)), lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substring(v, i - 1, 1), '^\p{L}$') THEN upper(substring(v, i, 1)) ELSE lower(substring(v, i, 1)) END), '') END ELSE v END AS query_name
    FROM raw_keys
),
r AS (
    SELECT *, CASE WHEN body IS NULL OR body = '' OR NOT coalesce(json_valid(body), false) THEN false
                   WHEN json_type(body) <> 'OBJECT' THEN false
                   ELSE NOT list_contains(json_keys(body), 'errmsg') END AS ok
    FROM responses
),
counts AS (
    SELECT provider, query_name, query_surname, count(*) AS n_rows, count(*) FILTER (WHERE ok) AS n_ok
    FROM r GROUP BY ALL
),
best AS (
    SELECT provider, query_name, query_surname, body FROM (
        SELECT provider, query_name, query_surname, body,
            row_number() OVER (PARTITION BY provider, query_name, query_surname ORDER BY fetched_at DESC, body DESC) AS rn
        FROM r WHERE ok) WHERE rn = 1
),
answers AS (
    SELECT k.*,
        coalesce(k.query_name <> '', false) AND coalesce(c.n_ok > 0, false) AS answered,
        coalesce(k.query_name <> '', false) AND coalesce(c.n_rows > 0 AND c.n_ok = 0, false) AS failed,
        b.body AS raw_body
    FROM keys k
    LEFT JOIN counts c USING (provider, query_name, query_surname)
    LEFT JOIN best b USING (provider, query_name, query_surname)
),
facts AS (
    SELECT *,
        CASE WHEN answered THEN raw_body END AS body,
        CASE WHEN answered THEN json_extract_string(raw_body, '$.gender') END AS g,
        CASE WHEN answered THEN CASE provider
            WHEN 'gender_api' THEN TRY_CAST(json_extract_string(raw_body, '$.samples') AS DOUBLE)
            WHEN 'name_api' THEN TRY_CAST(json_extract_string(raw_body, '$.confidence') AS DOUBLE)
            WHEN 'namsor' THEN abs(TRY_CAST(json_extract_string(raw_body, '$.scale') AS DOUBLE))
            WHEN 'genderize_io' THEN TRY_CAST(json_extract_string(raw_body, '$.count') AS DOUBLE)
        END END AS ev
    FROM answers
),
facts2 AS (
    SELECT *, answered AND coalesce(CASE WHEN provider IN ('name_api', 'name_api_full') THEN g IN ('FEMALE', 'MALE')
                                          ELSE g IN ('female', 'male') END, false) AS gendered
    FROM facts
),
per AS (
    SELECT record_id, provider,
        bool_or(pos = 0) AS has_mid, bool_or(pos = -1) AS has_full,
        coalesce(bool_or(answered) FILTER (WHERE pos = 0), false) AS a0,
        coalesce(bool_or(answered) FILTER (WHERE pos = 1), false) AS a1,
        coalesce(bool_or(answered) FILTER (WHERE pos = 2), false) AS a2,
        coalesce(bool_or(answered) FILTER (WHERE pos = -1), false) AS af,
        coalesce(bool_or(gendered) FILTER (WHERE pos = 0), false) AS g0,
        coalesce(bool_or(gendered) FILTER (WHERE pos = 1), false) AS g1,
        coalesce(bool_or(failed) FILTER (WHERE pos = 0), false) AS f0,
        coalesce(bool_or(failed) FILTER (WHERE pos = 1), false) AS f1,
        coalesce(bool_or(failed) FILTER (WHERE pos = 2), false) AS f2,
        coalesce(bool_or(failed) FILTER (WHERE pos = -1), false) AS ff,
        max(ev) FILTER (WHERE pos = 0) AS e0, max(ev) FILTER (WHERE pos = 1) AS e1,
        max(body) FILTER (WHERE pos = 0) AS b0, max(body) FILTER (WHERE pos = 1) AS b1,
        max(body) FILTER (WHERE pos = 2) AS b2, max(body) FILTER (WHERE pos = -1) AS bf,
        max(g) FILTER (WHERE pos = 0) AS gg0, max(g) FILTER (WHERE pos = 1) AS gg1,
        max(g) FILTER (WHERE pos = 2) AS gg2, max(g) FILTER (WHERE pos = -1) AS ggf
    FROM facts2 GROUP BY record_id, provider
),
choice AS (
    SELECT *,
        a0 AND (provider <> 'genderize_io' OR e0 IS NOT NULL) AS el0,
        a1 AND (provider <> 'genderize_io' OR e1 IS NOT NULL) AS el1
    FROM per
),
chosen AS (
    SELECT *,
        CASE WHEN has_full THEN -1
             WHEN NOT has_mid THEN 2
             WHEN (g0 OR g1) AND el0 AND (NOT el1 OR coalesce(e0, '-inf'::DOUBLE) >= coalesce(e1, '-inf'::DOUBLE)) THEN 0
             WHEN (g0 OR g1) AND el1 THEN 1
             WHEN has_mid AND NOT (g0 OR g1) AND a0 AND a1 THEN 2
        END AS k,
        has_mid AND NOT (g0 OR g1) AND a0 AND a1 AS needs_round2
    FROM choice
),
resolved AS (
    SELECT *,
        coalesce(CASE k WHEN -1 THEN af WHEN 2 THEN a2 WHEN 0 THEN a0 WHEN 1 THEN a1 END, false) AS answered,
        CASE k WHEN -1 THEN bf WHEN 2 THEN b2 WHEN 0 THEN b0 WHEN 1 THEN b1 END AS chosen_body,
        CASE k WHEN -1 THEN ggf WHEN 2 THEN gg2 WHEN 0 THEN gg0 WHEN 1 THEN gg1 END AS chosen_gender
    FROM chosen
),
status AS (
    SELECT provider, answered,
        NOT answered AND (ff OR (NOT has_mid AND NOT has_full AND f2) OR (has_mid AND (f0 OR f1))
                          OR (needs_round2 AND f2)) AS failed
    FROM resolved
),
counts_by AS (
    SELECT provider, count(*) AS n_rows, count(*) FILTER (WHERE answered) AS n_answered,
        count(*) FILTER (WHERE failed) AS n_failed
    FROM status GROUP BY provider
    UNION ALL
    SELECT 'gender_guesser', count(*), count(*), 0 FROM people
)
SELECT provider, n_rows, n_answered, n_failed, n_rows - n_answered - n_failed AS n_missing,
    n_answered = n_rows AS complete
FROM counts_by
