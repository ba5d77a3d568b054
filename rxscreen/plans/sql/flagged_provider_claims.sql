-- Flagged providers' new values above the excluded providers' mean.
-- uses: yearly_measures, score_new_providers, drug_ttest, drug_classes
SELECT
    line_no, npi, drug_name, measure, value::DOUBLE AS value,
    mean0 AS other_mean, mean1 AS excluded_mean
FROM yearly_measures AS m
JOIN score_new_providers USING (npi)
JOIN drug_ttest USING (drug_name, measure)
JOIN drug_classes USING (drug_name, measure)
WHERE year = 'new' AND prediction = 1 AND p <= 0.05 AND mean1 > mean0
    AND is_fraud = 1 AND m.value * n > total
