-- Pairwise-complete correlations of all features, drug columns and the label in training.
-- uses: provider_feature_table, pivot_drug_features, provider_sides
WITH cells AS (
    SELECT npi, feature, value
    FROM (
        FROM (
            UNPIVOT (SELECT * EXCLUDE (specialty, split) FROM provider_feature_table)
            ON COLUMNS(* EXCLUDE (npi)) INTO NAME feature VALUE value
        )
        UNION ALL
        FROM pivot_drug_features
    )
    JOIN provider_sides USING (npi)
    WHERE split = 'train'
)
SELECT
    a.feature AS col_a, b.feature AS col_b, count(*) AS n,
    CASE
        WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value)
    END AS r
FROM cells AS a
JOIN cells AS b ON a.npi = b.npi AND a.feature < b.feature
GROUP BY a.feature, b.feature
HAVING count(*) >= 2
