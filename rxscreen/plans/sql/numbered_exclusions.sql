-- The exclusions that carry a provider number.
SELECT npi, excltype FROM exclusions WHERE npi <> 0
