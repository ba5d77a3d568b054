-- Later exclusions among the providers who were not excluded yet.
-- uses: naive_bayes_scores
SELECT
    *,
    later_rate / nullif(sum(n_later_excluded) OVER side / sum(n_providers) OVER side, 0) AS lift
FROM (
    SELECT
        split, prediction,
        count(*) AS n_providers,
        count(later.npi) AS n_later_excluded,
        n_later_excluded / n_providers AS later_rate
    FROM naive_bayes_scores AS s
    LEFT JOIN (
        SELECT DISTINCT npi
        FROM exclusion_updates
        WHERE npi <> 0 AND update_type = 'EXCLUDE' AND effective_date IS NOT NULL
    ) AS later ON s.npi = later.npi
    WHERE is_fraud = 0
    GROUP BY split, prediction
)
WINDOW side AS (PARTITION BY split)
