-- The values of the selected pairs for each year and provider.
-- uses: yearly_measures, significant_drug_measures
SELECT year, npi, feature, value
FROM yearly_measures
JOIN significant_drug_measures USING (drug_name, measure)
WHERE is_first AND npi IS NOT NULL
