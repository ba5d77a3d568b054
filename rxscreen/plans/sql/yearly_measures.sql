-- Each measure that is present on a line with a drug, and whether the line is the provider's first.
-- uses: yearly_lines
UNPIVOT (
    SELECT
        year, line_no, npi, drug_name,
        line_no = min(line_no) OVER (PARTITION BY year, npi, drug_name) AS is_first,
        COLUMNS('^total_')::DECIMAL(21, 2)
    FROM yearly_lines
    WHERE drug_name IS NOT NULL
)
ON total_drug_cost, total_claim_count, total_day_supply INTO NAME measure VALUE value
