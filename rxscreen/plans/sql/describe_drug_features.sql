-- The distribution of every selected drug column.
-- uses: significant_drug_measures, pivot_drug_features
SELECT
    feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
    quantile_cont(value, 0.25) AS q25,
    quantile_cont(value, 0.5) AS q50,
    quantile_cont(value, 0.75) AS q75,
    max(value) AS max
FROM significant_drug_measures
LEFT JOIN pivot_drug_features USING (feature)
GROUP BY feature
