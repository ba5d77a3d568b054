-- Each provider's attributes, label and label-free features.
-- uses: labelled_providers, base_features
SELECT p.npi, first_name, last_name, city, state, specialty, is_fraud, f.* EXCLUDE (npi)
FROM labelled_providers AS p
JOIN base_features AS f ON p.npi = f.npi
