-- The hundred best paid recipients.
-- uses: payment_totals
SELECT * FROM payment_totals
ORDER BY total_payment_sum DESC, first_name, last_name, city, state
LIMIT 100
