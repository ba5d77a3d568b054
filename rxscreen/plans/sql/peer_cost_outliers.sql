-- The lines that cost over three times their drug's median per claim.
SELECT
    *,
    count(*) OVER peers AS n_peers,
    median(cost_per_claim) OVER peers AS peer_median,
    cost_per_claim / peer_median AS cost_ratio
FROM (
    SELECT line_no, npi, drug_name, total_drug_cost::DOUBLE / total_claim_count AS cost_per_claim
    FROM claims
    WHERE drug_name IS NOT NULL AND total_drug_cost > 0 AND total_claim_count > 0
)
WINDOW peers AS (PARTITION BY drug_name)
QUALIFY n_peers >= 10 AND round(cost_ratio, 9) > 3
