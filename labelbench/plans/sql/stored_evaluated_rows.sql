-- The evaluated table as stored and read back: every column, copies kept,
-- plus the untuned prediction.
SELECT record_id, provider, origin, first_name, middle_name, last_name, full_name, gender,
    api_gender, api_name, api_accuracy, api_samples, api_duration, api_confidence,
    api_male_proportion, api_first_name, api_last_name, api_scale, api_count, api_probability,
    evaluated_at, CASE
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
