-- Student's test per drug and measure; p by the series in Abramowitz and Stegun, 26.7.3-4.
-- uses: drug_classes
SELECT
    * EXCLUDE (angle),
    CASE
        WHEN t IS NULL THEN if(mean0 <> mean1, 0, NULL)
        WHEN df % 2 = 0 THEN 1 - sin(angle) * list_sum([
            exp(lgamma(j + 0.5) - lgamma(j + 1) - lgamma(0.5)) * pow(cos(angle), 2 * j)
            FOR j IN range(df // 2)
        ])
        ELSE 1 - 2 / pi() * (angle + sin(angle) * list_sum([
            exp(lgamma(j + 1) + lgamma(1.5) - lgamma(j + 1.5)) * pow(cos(angle), 2 * j + 1)
            FOR j IN range((df - 1) // 2)
        ]))
    END AS p
FROM (
    SELECT
        drug_name, measure, a.n AS n0, b.n AS n1, a.mean AS mean0, b.mean AS mean1,
        n0 + n1 - 2 AS df,
        (mean0 - mean1) / nullif(
            sqrt(((n0 - 1) * a.variance + (n1 - 1) * b.variance) / df * (1 / n0 + 1 / n1)), 0
        ) AS t,
        atan(abs(t) / sqrt(df)) AS angle
    FROM (FROM drug_classes WHERE is_fraud = 0 AND n >= 3) AS a
    JOIN (FROM drug_classes WHERE is_fraud = 1 AND n >= 3) AS b USING (drug_name, measure)
)
