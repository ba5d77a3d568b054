-- The labelled providers before their gaps are filled.
-- uses: yearly_profiles, fraud_flags
SELECT * EXCLUDE (year) FROM yearly_profiles LEFT JOIN fraud_flags USING (npi) WHERE year = 'base'
