-- Accuracy and samples as doubles for the gender_api providers (copies kept).
SELECT record_id, provider, CAST(api_accuracy AS DOUBLE) AS s1, CAST(api_samples AS DOUBLE) AS s2
FROM evaluations
WHERE provider IN ('gender_api', 'gender_api_full')
