-- The pairs that become features.
-- uses: drug_ttest
SELECT drug_name, measure, drug_name || '_' || measure AS feature, mean1 > mean0 AS higher_in_fraud
FROM drug_ttest
WHERE p <= 0.05
