-- The providers who match exclusions without a number by name and place.
-- uses: provider_names, fraud_flags
SELECT
    p.npi,
    count(*) AS n_entries,
    min(excldate) AS first_excldate,
    max(n_namesakes) AS n_namesakes,
    p.npi IN (SELECT npi FROM fraud_flags) AS already_labelled
FROM (
    SELECT *, count(*) OVER (PARTITION BY first_name, last_name, city, state) - 1 AS n_namesakes
    FROM provider_names
) AS p
JOIN exclusions AS e ON upper(firstname) = first_name AND upper(lastname) = last_name
    AND upper(e.city) = p.city AND upper(e.state) = p.state
WHERE coalesce(e.npi, 0) = 0
GROUP BY p.npi
