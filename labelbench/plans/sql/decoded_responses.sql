-- Every response row with its failure reason and typed fields.
WITH r AS (SELECT *, CASE
        WHEN body IS NULL THEN 'null'
        WHEN body = '' THEN 'empty'
        WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'malformed'
        WHEN list_contains(json_keys(body), 'errmsg') THEN 'errmsg'
    END AS reason FROM responses)
SELECT provider, query_name, query_surname, fetched_at, reason IS NULL AS ok, reason,
    CASE WHEN reason IS NULL THEN json_extract_string(body, '$.gender') END AS api_gender,
    CASE WHEN reason IS NULL THEN json_extract_string(body, '$.name') END AS api_name,
    CASE WHEN reason IS NULL THEN TRY_CAST(json_extract_string(body, '$.samples') AS BIGINT) END AS api_samples,
    CASE WHEN reason IS NULL THEN TRY_CAST(json_extract_string(body, '$.accuracy') AS BIGINT) END AS api_accuracy,
    CASE WHEN reason IS NULL THEN json_extract_string(body, '$.duration') END AS api_duration,
    CASE WHEN reason IS NULL THEN TRY_CAST(json_extract_string(body, '$.confidence') AS DOUBLE) END AS api_confidence,
    CASE WHEN reason IS NULL THEN TRY_CAST(json_extract_string(body, '$.scale') AS DOUBLE) END AS api_scale,
    CASE WHEN reason IS NULL THEN TRY_CAST(json_extract_string(body, '$.probability') AS DOUBLE) END AS api_probability,
    CASE WHEN reason IS NULL THEN TRY_CAST(json_extract_string(body, '$.count') AS DOUBLE) END AS api_count,
    CASE WHEN reason IS NULL THEN json_extract_string(body, '$.firstName') END AS api_first_name,
    CASE WHEN reason IS NULL THEN json_extract_string(body, '$.lastName') END AS api_last_name,
    CASE WHEN reason IS NULL THEN json_extract_string(body, '$.maleProportion') END AS api_male_proportion
FROM r
