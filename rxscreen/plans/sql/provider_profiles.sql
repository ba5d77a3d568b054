-- A provider's statistics on each of its sets of attributes.
-- uses: distinct_providers, provider_stats
SELECT * FROM distinct_providers JOIN provider_stats USING (npi)
