-- Cost and exclusions by specialty and band of industry payments.
-- uses: labelled_providers
SELECT
    specialty,
    CASE
        WHEN total_payment_sum <= 0 THEN 0
        WHEN total_payment_sum < 100 THEN 1
        WHEN total_payment_sum < 1000 THEN 2
        WHEN total_payment_sum < 10000 THEN 3
        ELSE 4
    END AS payment_band,
    count(*) AS n_providers,
    sum(is_fraud)::BIGINT AS n_excluded,
    avg(is_fraud) AS fraud_rate,
    avg(total_drug_cost_sum) AS mean_drug_cost,
    sum(total_drug_cost_sum) / nullif(sum(total_claim_count_sum), 0) AS cost_per_claim
FROM labelled_providers
GROUP BY ALL
