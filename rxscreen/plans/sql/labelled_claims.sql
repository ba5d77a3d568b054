-- Every line of a provider, with its label and split.
-- uses: drug_lines, train_valid_split, fraud_flags
SELECT l.*, coalesce(is_fraud, 0) AS is_fraud, split
FROM drug_lines AS l
JOIN train_valid_split USING (npi)
LEFT JOIN fraud_flags USING (npi)
