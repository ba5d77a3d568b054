-- The naive Bayes score of every provider.
-- uses: yearly_scores, provider_sides
SELECT npi, split, is_fraud, log_odds, score, prediction
FROM yearly_scores
JOIN provider_sides USING (npi)
WHERE year = 'base'
