-- Each provider's summed lines beside its summary row.
SELECT
    npi,
    l.n AS lines_claim_count,
    s.total_claim_count AS summary_claim_count,
    l.cost::DOUBLE AS lines_drug_cost,
    s.total_drug_cost::DOUBLE AS summary_drug_cost,
    CASE
        WHEN s.npi IS NULL THEN 'claims_only'
        WHEN l.npi IS NULL THEN 'summary_only'
        WHEN s.total_claim_count IS NULL OR s.total_drug_cost IS NULL THEN 'unknown'
        WHEN l.n > s.total_claim_count OR l.cost > s.total_drug_cost THEN 'lines_exceed'
        WHEN l.n = s.total_claim_count AND l.cost = s.total_drug_cost THEN 'equal'
        ELSE 'lines_below'
    END AS status
FROM (
    SELECT
        npi,
        coalesce(sum(total_claim_count), 0)::BIGINT AS n,
        coalesce(sum(total_drug_cost), 0) AS cost
    FROM claims
    WHERE npi IS NOT NULL
    GROUP BY npi
) AS l
FULL JOIN provider_summary AS s USING (npi)
