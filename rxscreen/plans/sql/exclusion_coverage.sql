-- How much of the exclusion list can label prescribers, per legal ground.
SELECT
    excltype,
    sum(n)::BIGINT AS n_entries,
    sum(if(npi IS NULL, n, 0))::BIGINT AS n_without_npi,
    count(npi) AS n_npis,
    count(n_lines) AS n_prescribers,
    coalesce(sum(cost), 0)::DOUBLE AS prescriber_drug_cost
FROM (
    SELECT coalesce(excltype, 'NA') AS excltype, nullif(npi, 0) AS npi, count(*) AS n
    FROM exclusions
    GROUP BY ALL
)
LEFT JOIN (
    SELECT npi, count(*) AS n_lines, sum(total_drug_cost) AS cost FROM claims GROUP BY npi
) USING (npi)
GROUP BY excltype
