-- The fraud in each tenth of the risk ranking.
-- uses: validation_scores
SELECT
    *,
    fraud_rate / nullif(sum(n_positive) OVER () / sum(n_providers) OVER (), 0) AS lift,
    sum(n_positive) OVER (ORDER BY decile) / nullif(sum(n_positive) OVER (), 0) AS cumulative_recall
FROM (
    SELECT
        (1 + 10 * place // n)::INTEGER AS decile,
        count(*) AS n_providers,
        sum(is_fraud)::BIGINT AS n_positive,
        avg(score) AS mean_score,
        avg(is_fraud) AS fraud_rate
    FROM (
        SELECT
            *,
            row_number() OVER (ORDER BY log_odds DESC, npi) - 1 AS place,
            count(*) OVER () AS n
        FROM validation_scores
    )
    GROUP BY decile
)
