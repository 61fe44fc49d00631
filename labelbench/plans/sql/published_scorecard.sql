-- Five providers under display names, metrics rounded half to even to 3 places.
WITH rows AS (
    SELECT DISTINCT record_id, provider, gender, CASE
        WHEN api_gender IN ('f', 'm') THEN api_gender
        WHEN provider IN ('gender_api', 'gender_api_full', 'namsor', 'genderize_io') AND api_gender = 'female' THEN 'f'
        WHEN provider IN ('gender_api', 'gender_api_full', 'namsor', 'genderize_io') AND api_gender = 'male' THEN 'm'
        WHEN provider IN ('name_api', 'name_api_full') AND api_gender = 'FEMALE' THEN 'f'
        WHEN provider IN ('name_api', 'name_api_full') AND api_gender = 'MALE' THEN 'm'
        WHEN provider = 'gender_guesser' AND api_gender IN ('female', 'mostly_female') THEN 'f'
        WHEN provider = 'gender_guesser' AND api_gender IN ('male', 'mostly_male') THEN 'm'
        ELSE 'u'
    END AS gender_infered
    FROM evaluations
),
cells AS (
    SELECT provider,
        count(*) FILTER (WHERE gender = 'f' AND gender_infered = 'f') AS ff,
        count(*) FILTER (WHERE gender = 'f' AND gender_infered = 'm') AS fm,
        count(*) FILTER (WHERE gender = 'f' AND gender_infered = 'u') AS fu,
        count(*) FILTER (WHERE gender = 'm' AND gender_infered = 'f') AS mf,
        count(*) FILTER (WHERE gender = 'm' AND gender_infered = 'm') AS mm,
        count(*) FILTER (WHERE gender = 'm' AND gender_infered = 'u') AS mu,
        count(*) FILTER (WHERE gender = 'u' AND gender_infered = 'f') AS uf,
        count(*) FILTER (WHERE gender = 'u' AND gender_infered = 'm') AS um,
        count(*) FILTER (WHERE gender = 'u' AND gender_infered = 'u') AS uu
    FROM rows
    GROUP BY provider
),
metrics AS (
    SELECT provider,
        CASE WHEN ff + fm + mf + mm + fu + mu = 0 THEN NULL ELSE CAST(fm + mf + fu + mu AS DOUBLE) / (ff + fm + mf + mm + fu + mu) END AS e1, CASE WHEN ff + fm + mf + mm = 0 THEN NULL ELSE CAST(fm + mf AS DOUBLE) / (ff + fm + mf + mm) END AS e2, CASE WHEN ff + fm + mf + mm = 0 THEN NULL ELSE CAST(mf - fm AS DOUBLE) / (ff + fm + mf + mm) END AS e3, CASE WHEN ff + fm + mf + mm + fu + mu = 0 THEN NULL ELSE CAST(fu + mu AS DOUBLE) / (ff + fm + mf + mm + fu + mu) END AS e4, CASE WHEN ff + fm + mf + mm + 0.2e0 * (fu + mu) = 0 THEN NULL ELSE (fm + mf + 0.2e0 * (fu + mu)) / (ff + fm + mf + mm + 0.2e0 * (fu + mu)) END AS e5
    FROM cells
)
SELECT CASE provider
        WHEN 'gender_api' THEN 'Gender API'
        WHEN 'gender_guesser' THEN 'gender-guesser'
        WHEN 'genderize_io' THEN 'genderize.io'
        WHEN 'name_api_full' THEN 'NameAPI'
        WHEN 'namsor' THEN 'NamSor'
    END AS service,
    round_even(e1, 3) AS errorCoded,
    round_even(e2, 3) AS errorCodedWithoutNA,
    round_even(e3, 3) AS errorGenderBias,
    round_even(e4, 3) AS naCoded,
    round_even(e5, 3) AS WeightedError
FROM metrics
WHERE provider IN ('gender_api', 'gender_guesser', 'genderize_io', 'name_api_full', 'namsor')
