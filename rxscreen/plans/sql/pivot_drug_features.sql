-- The cells of the wide drug table.
-- uses: yearly_cells
SELECT npi, feature, value::DOUBLE AS value FROM yearly_cells WHERE year = 'base'
