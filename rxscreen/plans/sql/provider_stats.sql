-- The nine statistics per provider.
-- uses: yearly_statistics
SELECT * EXCLUDE (year) FROM yearly_statistics WHERE year = 'base'
