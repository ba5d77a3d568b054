-- One flag per excluded provider number.
-- uses: numbered_exclusions
SELECT DISTINCT npi, 1 AS is_fraud FROM numbered_exclusions
