-- Each specialty's providers and excluded training providers.
-- uses: labelled_providers, train_valid_split
SELECT
    specialty,
    count(*) AS n_providers,
    count(*) FILTER (split = 'train') AS n_train,
    count(*) FILTER (split = 'train' AND is_fraud = 1) AS spec_weight
FROM labelled_providers
JOIN train_valid_split USING (npi)
GROUP BY specialty
