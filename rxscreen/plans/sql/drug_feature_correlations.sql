-- The correlations among the drug columns and the label.
-- uses: correlation_matrix, significant_drug_measures
WITH names AS (SELECT feature FROM significant_drug_measures UNION ALL SELECT 'is_fraud')
SELECT * FROM correlation_matrix WHERE col_a IN (FROM names) AND col_b IN (FROM names)
