-- All recipients, ranked from the best paid down.
-- uses: payment_totals
SELECT *, rank() OVER (ORDER BY total_payment_sum DESC) AS payment_rank FROM payment_totals
