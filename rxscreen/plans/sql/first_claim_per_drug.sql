-- Each provider's first line for a drug.
SELECT
    npi, drug_name, line_no, generic_name, total_drug_cost, total_claim_count, total_day_supply,
    count(*) OVER pair - 1 AS n_dropped
FROM claims
WHERE npi IS NOT NULL AND drug_name IS NOT NULL
WINDOW pair AS (PARTITION BY npi, drug_name)
QUALIFY line_no = min(line_no) OVER pair
