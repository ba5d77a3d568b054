-- Each state's ten riskiest new providers who are not excluded.
-- uses: yearly_scores, yearly_features, fraud_flags
SELECT
    state,
    row_number() OVER (PARTITION BY state ORDER BY log_odds DESC, npi)::INTEGER AS queue_rank,
    npi, specialty, log_odds, top_feature
FROM yearly_scores
JOIN yearly_features USING (year, npi)
ANTI JOIN fraud_flags USING (npi)
WHERE year = 'new'
QUALIFY queue_rank <= 10
