-- Counts and rates at each alert threshold.
-- uses: validation_scores
SELECT *, row_number() OVER (ORDER BY f1 DESC, threshold_percent) = 1 AS is_best
FROM (
    SELECT
        threshold_percent,
        count(*) FILTER (is_fraud = 1 AND score > threshold_percent / 100) AS tp,
        count(*) FILTER (is_fraud = 0 AND score > threshold_percent / 100) AS fp,
        count(*) FILTER (is_fraud = 1) - tp AS fn,
        count(*) FILTER (is_fraud = 0) - fp AS tn,
        coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
        coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM (SELECT *, unnest(range(1, 100))::INTEGER AS threshold_percent FROM validation_scores)
    GROUP BY threshold_percent
)
