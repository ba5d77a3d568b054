-- The features of each year and provider, with the state fitted on the base year.
-- uses: yearly_features, yearly_drug_stats, specialty_weights
SELECT f.*, drug_sum, coalesce(spec_weight, 0)::DOUBLE AS spec_weight, drug_mean, drug_variance
FROM yearly_features AS f
JOIN yearly_drug_stats USING (year, npi)
LEFT JOIN specialty_weights USING (specialty)
