-- The naive Bayes score of each year and provider, and the feature that adds most to it.
-- uses: yearly_evidence
SELECT
    *,
    1 / (1 + exp(least(-log_odds, 700))) AS score,
    (log_odds > 0)::INTEGER AS prediction
FROM (
    SELECT
        year, npi,
        first(feature ORDER BY part DESC, feature) AS top_feature,
        max(prior_odds) + list_sum(list(part ORDER BY feature)) AS log_odds
    FROM yearly_evidence
    GROUP BY year, npi
)
