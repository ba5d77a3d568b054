-- The split and label of each provider.
-- uses: train_valid_split, fraud_flags
SELECT npi, split, coalesce(is_fraud, 0) AS is_fraud
FROM train_valid_split
LEFT JOIN fraud_flags USING (npi)
