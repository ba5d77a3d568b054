-- The accepted summary records, typed.
-- uses: csv_accepted_records
SELECT
    record_no,
    texts['npi']::BIGINT AS npi,
    texts['total_claim_count']::BIGINT AS total_claim_count,
    texts['total_drug_cost']::DECIMAL(18, 2) AS total_drug_cost,
    texts['bene_count']::BIGINT AS bene_count,
    texts['brand_claim_count']::BIGINT AS brand_claim_count,
    texts['generic_claim_count']::BIGINT AS generic_claim_count,
    texts['lis_claim_count']::BIGINT AS lis_claim_count,
    texts['opioid_claim_count']::BIGINT AS opioid_claim_count,
    texts['la_opioid_claim_count']::BIGINT AS la_opioid_claim_count,
    texts['antibiotic_claim_count']::BIGINT AS antibiotic_claim_count,
    texts['antipsych_claim_count_ge65']::BIGINT AS antipsych_claim_count_ge65,
    texts['beneficiary_average_risk_score']::DOUBLE AS beneficiary_average_risk_score
FROM csv_accepted_records
WHERE feed = 'summary'
