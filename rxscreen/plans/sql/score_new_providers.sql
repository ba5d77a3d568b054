-- The naive Bayes scores of the new year's providers.
-- uses: yearly_scores, yearly_features
SELECT npi, specialty, state, log_odds, score, prediction
FROM yearly_scores
JOIN yearly_features USING (year, npi)
WHERE year = 'new'
