-- The profiles with the total paid to their name and place.
-- uses: provider_profiles, payment_totals
SELECT p.*, r.total_payment_sum
FROM provider_profiles AS p
LEFT JOIN payment_totals AS r
    ON upper(p.first_name) = r.first_name AND upper(p.last_name) = r.last_name
    AND upper(p.city) = r.city AND upper(p.state) = r.state
