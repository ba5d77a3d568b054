-- The correlations among the provider features and the label in training.
-- uses: provider_feature_table
WITH cells AS (
    FROM (SELECT * EXCLUDE (specialty, split) FROM provider_feature_table WHERE split = 'train')
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (npi))))
)
SELECT
    col_a, col_b, count(x) AS n,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM (
    SELECT
        a.feature AS col_a, b.feature AS col_b,
        if(b.value IS NULL, NULL, a.value) AS x,
        if(a.value IS NULL, NULL, b.value) AS y
    FROM cells AS a
    JOIN cells AS b ON a.npi = b.npi AND a.feature < b.feature
)
GROUP BY col_a, col_b
