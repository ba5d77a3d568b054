-- The accepted claim records, typed.
-- uses: csv_accepted_records
SELECT
    record_no,
    texts['npi']::BIGINT AS npi,
    texts['nppes_provider_first_name'] AS first_name,
    texts['nppes_provider_last_org_name'] AS last_name,
    texts['nppes_provider_city'] AS city,
    texts['nppes_provider_state'] AS state,
    texts['specialty_description'] AS specialty,
    texts['drug_name'] AS drug_name,
    texts['generic_name'] AS generic_name,
    texts['total_drug_cost']::DECIMAL(18, 2) AS total_drug_cost,
    texts['total_claim_count']::BIGINT AS total_claim_count,
    texts['total_day_supply']::BIGINT AS total_day_supply
FROM csv_accepted_records
WHERE feed = 'claims'
