-- The quality of naive Bayes on the validation providers of each specialty.
-- uses: validation_scores, labelled_providers
WITH scores AS (SELECT s.*, specialty FROM validation_scores s JOIN labelled_providers USING (npi))
SELECT
    specialty,
    count(*) AS n_valid,
    count(*) FILTER (is_fraud = 1) AS n_positive,
    count(*) FILTER (is_fraud = 0 AND prediction = 0) AS tn,
    count(*) FILTER (is_fraud = 0 AND prediction = 1) AS fp,
    count(*) FILTER (is_fraud = 1 AND prediction = 0) AS fn,
    count(*) FILTER (is_fraud = 1 AND prediction = 1) AS tp,
    avg((score - is_fraud) ** 2) AS brier,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    (tn + tp) / n_valid AS accuracy,
    (
        SELECT avg((sign(p.log_odds - n.log_odds) + 1) / 2)
        FROM scores AS p
        JOIN scores AS n ON p.is_fraud = n.is_fraud + 1 AND p.specialty = n.specialty
        WHERE p.specialty = scores.specialty
    ) AS roc_auc
FROM scores
GROUP BY specialty
