-- The prior, mean and smoothed variance of each class and feature.
-- uses: yearly_z_scores, provider_sides
SELECT
    is_fraud, feature, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY feature) AS prior,
    favg(z) AS mean,
    var_pop(z) + 1e-9 AS variance
FROM yearly_z_scores
JOIN provider_sides USING (npi)
WHERE year = 'base' AND split = 'train'
GROUP BY is_fraud, feature
QUALIFY prior < 1
