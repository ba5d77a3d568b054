-- What each claim line says was prescribed.
SELECT
    line_no, npi, drug_name, specialty_description AS specialty,
    total_drug_cost, total_claim_count, total_day_supply
FROM claims
