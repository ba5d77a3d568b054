-- Every record that cannot be loaded, with the first reason that applies.
-- uses: csv_split_records, csv_values
SELECT
    record_no, feed, file_name,
    CASE
        WHEN lacks_column IS NULL THEN 'unknown_feed'
        WHEN lacks_column THEN 'missing_column'
        WHEN len(fields) IS DISTINCT FROM len(headers) THEN 'bad_record'
        WHEN has_bad_number THEN 'bad_number'
    END AS reason,
    record_text
FROM csv_split_records
LEFT JOIN (
    SELECT record_no, bool_or(place IS NULL) AS lacks_column, bool_or(is_faulty) AS has_bad_number
    FROM csv_values
    GROUP BY record_no
) USING (record_no)
WHERE reason IS NOT NULL
