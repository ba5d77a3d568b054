-- One profile per year and provider, with its payment total and with its gaps.
-- uses: yearly_lines, yearly_statistics, yearly_recipients
SELECT p.*, s.* EXCLUDE (year, npi), r.total::DOUBLE AS total_payment_sum
FROM (
    SELECT year, npi, first_name, last_name, city, state, specialty
    FROM yearly_lines
    QUALIFY row_number() OVER (PARTITION BY year, npi ORDER BY line_no) = 1
) AS p
JOIN yearly_statistics AS s ON p.year = s.year AND p.npi = s.npi
LEFT JOIN yearly_recipients AS r ON p.year = r.year
    AND upper(p.first_name) = r.first_name AND upper(p.last_name) = r.last_name
    AND upper(p.city) = r.city AND upper(p.state) = r.state
