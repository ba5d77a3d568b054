-- The payment records that agree in recipient, date and amount.
-- uses: yearly_payments
SELECT
    first_name, last_name, city, state, date_of_payment,
    amount AS total_payment,
    count(*) AS n_records,
    min(record_id) AS first_record_id,
    (sum(amount) - min(amount))::DOUBLE AS extra_amount
FROM yearly_payments
WHERE year = 'base'
    AND first_name || last_name || city || state || date_of_payment || amount IS NOT NULL
GROUP BY ALL
HAVING n_records > 1
