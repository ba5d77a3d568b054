-- The labelled providers of the accepted CSV records.
-- uses: ingest_claims_csv, ingest_payments_csv, ingest_exclusions_csv
WITH profiles AS (
    SELECT
        npi,
        first(COLUMNS('^(first_name|last_name|city|state|specialty)$') ORDER BY record_no),
        coalesce(sum(total_drug_cost), 0)::DOUBLE AS total_drug_cost_sum,
        sum(total_drug_cost)::DOUBLE / count(total_drug_cost) AS total_drug_cost_mean,
        max(total_drug_cost)::DOUBLE AS total_drug_cost_max,
        coalesce(sum(total_claim_count), 0)::DOUBLE AS total_claim_count_sum,
        sum(total_claim_count)::DOUBLE / count(total_claim_count) AS total_claim_count_mean,
        max(total_claim_count)::DOUBLE AS total_claim_count_max,
        coalesce(sum(total_day_supply), 0)::DOUBLE AS total_day_supply_sum,
        sum(total_day_supply)::DOUBLE / count(total_day_supply) AS total_day_supply_mean,
        max(total_day_supply)::DOUBLE AS total_day_supply_max
    FROM ingest_claims_csv
    WHERE npi IS NOT NULL
    GROUP BY npi
),
recipients AS (
    SELECT upper(COLUMNS('_name$|^city$|^state$')), sum(total_payment)::DOUBLE AS total_payment_sum
    FROM ingest_payments_csv
    GROUP BY ALL
)
SELECT
    npi,
    coalesce(COLUMNS('_name$|^city$|^state$|^specialty$'), 'NA'),
    coalesce(COLUMNS('^total_|^is_fraud$'), 0)
FROM (
    SELECT p.*, total_payment_sum, is_fraud
    FROM profiles AS p
    LEFT JOIN ingest_exclusions_csv USING (npi)
    LEFT JOIN recipients AS r
        ON upper(p.first_name) = r.first_name AND upper(p.last_name) = r.last_name
        AND upper(p.city) = r.city AND upper(p.state) = r.state
)
