-- The condensed cells of each provider.
-- uses: yearly_drug_stats
SELECT * EXCLUDE (year) FROM yearly_drug_stats WHERE year = 'base'
