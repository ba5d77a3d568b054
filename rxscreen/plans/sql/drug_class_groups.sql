-- The training lines of each drug and class.
-- uses: labelled_claims
SELECT drug_name, is_fraud, count(*) AS n
FROM labelled_claims
WHERE split = 'train' AND drug_name IS NOT NULL
GROUP BY ALL
