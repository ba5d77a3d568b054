-- The text of every needed column in every record, and whether it is a faulty number.
-- uses: csv_split_records, csv_needed_columns
SELECT
    record_no, feed, header,
    list_position(headers, header) AS place,
    if(fields[place] IN ('', 'NA', 'N/A', 'NULL', 'NaN'), NULL, fields[place]) AS text,
    text IS NOT NULL AND NOT CASE kind
        WHEN 'whole' THEN regexp_full_match(text, '-?[0-9]+')
            AND TRY_CAST(text AS BIGINT) IS NOT NULL
        WHEN 'money' THEN regexp_full_match(text, '-?[0-9]+(\.[0-9]{1,2})?')
            AND TRY_CAST(text AS DECIMAL(18, 2)) IS NOT NULL
        WHEN 'fraction' THEN regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')
            AND coalesce(isfinite(TRY_CAST(text AS DOUBLE)), false)
        ELSE true
    END AS is_faulty
FROM csv_split_records
JOIN csv_needed_columns USING (feed)
