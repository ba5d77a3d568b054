-- Exclusion rates by specialty and state, with subtotals.
-- uses: labelled_providers
SELECT
    CASE
        WHEN specialty IS NULL THEN if(state IS NULL, 'all', 'state')
        ELSE if(state IS NULL, 'specialty', 'specialty_state')
    END AS grouping_level,
    specialty, state,
    count(*) AS n_providers,
    sum(is_fraud)::BIGINT AS n_excluded,
    avg(is_fraud) AS fraud_rate,
    sum(total_drug_cost_sum) AS drug_cost,
    coalesce(sum(total_drug_cost_sum) FILTER (is_fraud = 1), 0) AS excluded_drug_cost,
    avg(total_payment_sum) AS mean_payment
FROM labelled_providers
GROUP BY CUBE (specialty, state)
HAVING count(*) > 0
