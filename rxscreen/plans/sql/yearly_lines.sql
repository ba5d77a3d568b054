-- The claim lines of both years under the shared names, with redelivered ones once.
SELECT
    year, line_no, npi,
    nppes_provider_first_name AS first_name,
    nppes_provider_last_org_name AS last_name,
    nppes_provider_city AS city,
    nppes_provider_state AS state,
    specialty_description AS specialty,
    drug_name, generic_name, total_drug_cost, total_claim_count, total_day_supply,
    (submitted_at AT TIME ZONE 'UTC')::DATE AS submitted_date
FROM (
    SELECT 'base' AS year, * FROM claims
    UNION ALL BY NAME
    SELECT DISTINCT 'new' AS year, * FROM new_claims
)
