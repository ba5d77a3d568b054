-- What the prior and each feature add to the naive Bayes log odds of each year and provider.
-- uses: yearly_z_scores, naive_bayes_parameters
SELECT
    year, npi, feature, z,
    sum((2 * is_fraud - 1) * ln(prior)) AS prior_odds,
    sum((1 - 2 * is_fraud) * (ln(2 * pi() * variance) + (z - mean) ** 2 / variance) / 2) AS part
FROM yearly_z_scores
JOIN naive_bayes_parameters USING (feature)
GROUP BY ALL
