-- The payments by how they link to providers.
-- uses: unfilled_providers
SELECT
    status,
    count(record_id) AS n_payments,
    coalesce(sum(amount), 0)::DOUBLE AS total_amount,
    coalesce(sum(amount * n_matches), 0)::DOUBLE AS credited_amount
FROM unnest(['exact', 'case_only', 'ambiguous', 'unmatched', 'incomplete']) AS statuses (status)
LEFT JOIN (
    SELECT
        record_id, amount, count(npi) AS n_matches,
        CASE
            WHEN list_count(recipient) < 4 THEN 'incomplete'
            WHEN n_matches = 0 THEN 'unmatched'
            WHEN n_matches > 1 THEN 'ambiguous'
            WHEN bool_and(recipient = [first_name, last_name, city, state]) THEN 'exact'
            ELSE 'case_only'
        END AS status
    FROM (
        SELECT
            record_id, total_amount_of_payment_usdollars AS amount,
            [physician_first_name, physician_last_name, recipient_city, recipient_state]
                AS recipient
        FROM payments
    )
    LEFT JOIN unfilled_providers
        ON upper(first_name) = upper(recipient[1]) AND upper(last_name) = upper(recipient[2])
        AND upper(city) = upper(recipient[3]) AND upper(state) = upper(recipient[4])
    GROUP BY record_id, amount, recipient
) USING (status)
GROUP BY status
