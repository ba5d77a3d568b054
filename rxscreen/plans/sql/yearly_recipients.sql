-- The payments of each year and complete name and place.
-- uses: yearly_payments
SELECT
    year, first_name, last_name, city, state,
    count(*) AS n_payments,
    coalesce(sum(amount), 0) AS total,
    max(date_of_payment) AS last_payment_date
FROM yearly_payments
WHERE first_name || last_name || city || state IS NOT NULL
GROUP BY ALL
