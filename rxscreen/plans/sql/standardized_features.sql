-- The 15 features as z-scores.
-- uses: yearly_z_scores, provider_sides
SELECT
    npi, split, is_fraud,
    max(z) FILTER (feature = 'total_drug_cost_sum') AS total_drug_cost_sum,
    max(z) FILTER (feature = 'total_drug_cost_mean') AS total_drug_cost_mean,
    max(z) FILTER (feature = 'total_drug_cost_max') AS total_drug_cost_max,
    max(z) FILTER (feature = 'total_claim_count_sum') AS total_claim_count_sum,
    max(z) FILTER (feature = 'total_claim_count_mean') AS total_claim_count_mean,
    max(z) FILTER (feature = 'total_claim_count_max') AS total_claim_count_max,
    max(z) FILTER (feature = 'total_day_supply_sum') AS total_day_supply_sum,
    max(z) FILTER (feature = 'total_day_supply_mean') AS total_day_supply_mean,
    max(z) FILTER (feature = 'total_day_supply_max') AS total_day_supply_max,
    max(z) FILTER (feature = 'total_payment_sum') AS total_payment_sum,
    max(z) FILTER (feature = 'drug_max_minus_mean') AS drug_max_minus_mean,
    max(z) FILTER (feature = 'claim_max_minus_mean') AS claim_max_minus_mean,
    max(z) FILTER (feature = 'supply_max_minus_mean') AS supply_max_minus_mean,
    max(z) FILTER (feature = 'drug_sum') AS drug_sum,
    max(z) FILTER (feature = 'spec_weight') AS spec_weight
FROM yearly_z_scores
JOIN provider_sides USING (npi)
WHERE year = 'base'
GROUP BY npi, split, is_fraud
