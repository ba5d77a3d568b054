-- Every name, place and specialty of each provider.
-- uses: yearly_lines
SELECT DISTINCT npi, first_name, last_name, city, state, specialty
FROM yearly_lines
WHERE year = 'base' AND npi IS NOT NULL
