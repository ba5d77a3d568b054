-- The providers whose lines disagree on their attributes.
-- uses: yearly_lines
SELECT
    npi,
    count(*) AS n_lines,
    count(DISTINCT variant) AS n_variants,
    count(DISTINCT (first_name, last_name)) > 1 AS name_differs,
    count(DISTINCT (city, state)) > 1 AS place_differs,
    count(DISTINCT [specialty]) > 1 AS specialty_differs,
    min(line_no) FILTER (variant IS DISTINCT FROM earliest) AS first_conflict_line
FROM (
    SELECT
        *,
        [first_name, last_name, city, state, specialty] AS variant,
        first_value(variant) OVER (PARTITION BY npi ORDER BY line_no) AS earliest
    FROM yearly_lines
    WHERE year = 'base' AND npi IS NOT NULL
)
GROUP BY npi
HAVING n_variants > 1
