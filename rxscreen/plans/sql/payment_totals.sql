-- The payments per upper-case name and place.
-- uses: yearly_recipients
SELECT first_name, last_name, city, state, n_payments, total::DOUBLE AS total_payment_sum
FROM yearly_recipients
WHERE year = 'base'
