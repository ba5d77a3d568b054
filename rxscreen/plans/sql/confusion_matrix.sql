-- The four cells of the naive Bayes confusion matrix.
-- uses: validation_scores
SELECT actual, predicted, count(npi) AS n
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells (actual, predicted)
LEFT JOIN validation_scores ON is_fraud = actual AND prediction = predicted
GROUP BY actual, predicted
