-- The exact ROC curves of ranking by drug cost and by naive Bayes.
-- uses: labelled_providers, validation_scores
WITH steps AS (
    SELECT ranking, threshold, sum(1 - is_fraud) AS across, sum(is_fraud) AS up
    FROM (
        SELECT 'cost' AS ranking, total_drug_cost_sum AS threshold, is_fraud FROM labelled_providers
        UNION ALL
        SELECT 'naive_bayes', log_odds, is_fraud FROM validation_scores
    )
    GROUP BY ranking, threshold
),
points AS (
    SELECT
        *,
        sum(across) OVER falling::BIGINT AS fp,
        sum(up) OVER falling::BIGINT AS tp,
        sum(across) OVER whole AS n_negative,
        sum(up) OVER whole AS n_positive,
        row_number() OVER falling = 1
            OR lead((across, up)) OVER falling IS DISTINCT FROM (across, up) AS kept
    FROM steps
    WINDOW whole AS (PARTITION BY ranking),
        falling AS (PARTITION BY ranking ORDER BY threshold DESC)
    QUALIFY n_negative > 0 AND n_positive > 0
),
curves AS (
    SELECT
        ranking,
        row_number() OVER (PARTITION BY ranking ORDER BY threshold DESC) AS point_no,
        threshold, fp, tp, fp / n_negative AS fpr, tp / n_positive AS tpr, area
    FROM points
    JOIN (
        SELECT ranking, sum(across * (tp - up / 2) / n_negative / n_positive) AS area
        FROM points
        GROUP BY ranking
    ) USING (ranking)
    WHERE kept
)
FROM curves
UNION ALL
SELECT ranking, 0, NULL, 0, 0, 0, 0, area FROM curves WHERE point_no = 1
