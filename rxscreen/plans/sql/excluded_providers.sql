-- The labelled providers who are excluded.
-- uses: labelled_providers
SELECT * FROM labelled_providers WHERE is_fraud = 1
