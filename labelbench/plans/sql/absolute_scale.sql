-- namsor's scale magnitude (copies kept).
SELECT record_id, provider, abs(api_scale) AS s1
FROM evaluations
WHERE provider = 'namsor'
