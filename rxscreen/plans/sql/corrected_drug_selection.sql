-- The selected pairs, and whether their Benjamini-Hochberg adjusted p-value is small enough too.
-- uses: drug_ttest
SELECT drug_name, measure, p, min(scaled_p) OVER (ORDER BY p DESC) <= 0.05 AS survives
FROM (
    SELECT *, p * count(*) OVER () / count(*) OVER (ORDER BY p) AS scaled_p
    FROM drug_ttest
    WHERE p IS NOT NULL
)
QUALIFY p <= 0.05
