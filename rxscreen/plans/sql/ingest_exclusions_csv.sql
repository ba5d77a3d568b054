-- One flag per provider number among the accepted exclusion records.
-- uses: csv_accepted_records
SELECT npi, count(*) AS n_entries, count(DISTINCT excltype) AS n_types, 1 AS is_fraud
FROM (
    SELECT texts['NPI']::BIGINT AS npi, texts['EXCLTYPE'] AS excltype
    FROM csv_accepted_records
    WHERE feed = 'exclusions'
)
WHERE npi <> 0
GROUP BY npi
