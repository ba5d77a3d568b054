-- The AUC of each label-free feature alone, from the rank sum.
-- uses: yearly_feature_values, provider_sides
SELECT *, row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, feature)::INTEGER AS auc_rank
FROM (
    SELECT
        feature,
        avg(value) FILTER (is_fraud = 0) AS mean0,
        avg(value) FILTER (is_fraud = 1) AS mean1,
        (sum(is_fraud * mid_rank) - sum(is_fraud) * (sum(is_fraud) + 1) / 2)
            / nullif(sum(is_fraud) * sum(1 - is_fraud), 0) AS roc_auc
    FROM (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
        FROM yearly_feature_values
        JOIN provider_sides USING (npi)
        WHERE year = 'base'
        WINDOW rising AS (PARTITION BY feature ORDER BY round(value, 9))
    )
    GROUP BY feature
)
