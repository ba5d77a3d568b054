-- The 13 label-free features per provider.
-- uses: yearly_features
SELECT * EXCLUDE (year, specialty, state) FROM yearly_features WHERE year = 'base'
