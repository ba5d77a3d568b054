-- The labelled table from plain, case-sensitive joins.
-- uses: provider_profiles, numbered_exclusions
SELECT p.*, r.total_payment_sum, e.is_fraud
FROM provider_profiles AS p
LEFT JOIN (
    SELECT
        physician_first_name, physician_last_name, recipient_city, recipient_state,
        coalesce(sum(total_amount_of_payment_usdollars), 0)::DOUBLE AS total_payment_sum
    FROM payments
    GROUP BY ALL
) AS r ON p.first_name = physician_first_name AND p.last_name = physician_last_name
    AND p.city = recipient_city AND p.state = recipient_state
LEFT JOIN (SELECT npi, 1 AS is_fraud FROM numbered_exclusions) AS e ON p.npi = e.npi
