-- What each feature adds to the log odds of the flagged new providers.
-- uses: yearly_evidence, yearly_scores
SELECT npi, feature, z AS z_score, part AS log_odds_part
FROM yearly_evidence
JOIN yearly_scores USING (year, npi)
WHERE year = 'new' AND prediction = 1
