-- The 13 label-free features of each year and provider.
-- uses: yearly_profiles
SELECT
    *,
    total_drug_cost_max - total_drug_cost_mean AS drug_max_minus_mean,
    total_claim_count_max - total_claim_count_mean AS claim_max_minus_mean,
    total_day_supply_max - total_day_supply_mean AS supply_max_minus_mean
FROM (
    SELECT
        year, npi, coalesce(specialty, 'NA') AS specialty, coalesce(state, 'NA') AS state,
        CASE WHEN COLUMNS('^total_') > -1 THEN log10(COLUMNS('^total_') + 1) ELSE 0 END
    FROM yearly_profiles
)
