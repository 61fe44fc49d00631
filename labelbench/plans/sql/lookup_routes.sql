-- Lookup route per labelled row and provider.
SELECT p.record_id, s.provider,
    CASE WHEN s.lookup_mode = 'full' THEN 'full'
         WHEN CASE WHEN length(p.middle_name) > 1 THEN lower(p.middle_name) ELSE '' END = '' THEN 'first_only'
         ELSE 'first_mid' END AS route
FROM people p CROSS JOIN provider_specs s
