-- The lines of the selected drug that has the most.
-- uses: labelled_claims, significant_drug_measures
SELECT * EXCLUDE (split)
FROM labelled_claims
WHERE drug_name = (
    SELECT drug_name
    FROM labelled_claims
    SEMI JOIN significant_drug_measures USING (drug_name)
    GROUP BY drug_name
    ORDER BY count(*) DESC, drug_name
    LIMIT 1
)
