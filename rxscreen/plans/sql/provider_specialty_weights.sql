-- The weight of each provider's specialty.
-- uses: labelled_providers, specialty_weights
SELECT npi, specialty, spec_weight::DOUBLE AS spec_weight
FROM labelled_providers
JOIN specialty_weights USING (specialty)
