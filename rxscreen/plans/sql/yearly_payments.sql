-- The payments of both years with upper-case recipients, with redelivered ones once.
SELECT
    year, record_id, physician_profile_id, date_of_payment,
    upper(physician_first_name) AS first_name,
    upper(physician_last_name) AS last_name,
    upper(recipient_city) AS city,
    upper(recipient_state) AS state,
    total_amount_of_payment_usdollars AS amount
FROM (
    SELECT 'base' AS year, * FROM payments
    UNION ALL BY NAME
    SELECT DISTINCT 'new' AS year, * FROM new_payments
)
