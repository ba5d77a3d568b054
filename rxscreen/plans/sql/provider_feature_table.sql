-- The model features, label and split per provider.
-- uses: yearly_model_features, provider_sides
SELECT f.npi, specialty, split, is_fraud, f.* EXCLUDE (year, npi, specialty, state)
FROM yearly_model_features AS f
JOIN provider_sides AS s ON f.npi = s.npi
WHERE year = 'base'
