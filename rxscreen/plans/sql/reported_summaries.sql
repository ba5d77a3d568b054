-- The clustering measures of the providers with a patient count, with NaN as null.
SELECT
    npi, total_claim_count, total_drug_cost, bene_count, brand_claim_count, generic_claim_count,
    lis_claim_count, opioid_claim_count, la_opioid_claim_count, antibiotic_claim_count,
    antipsych_claim_count_ge65,
    if(isnan(beneficiary_average_risk_score), NULL, beneficiary_average_risk_score)
        AS beneficiary_average_risk_score
FROM provider_summary
WHERE bene_count IS NOT NULL
