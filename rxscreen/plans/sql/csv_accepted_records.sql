-- The needed texts of each accepted record, by header.
-- uses: csv_values, ingest_reject_report
SELECT record_no, feed, map(list(header ORDER BY header), list(text ORDER BY header)) AS texts
FROM csv_values
ANTI JOIN ingest_reject_report USING (record_no)
GROUP BY record_no, feed
