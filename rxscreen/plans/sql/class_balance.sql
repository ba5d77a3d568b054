-- Providers, lines and drugs on each side of the split.
-- uses: labelled_claims
SELECT
    split,
    count(DISTINCT npi) AS n_providers,
    count(DISTINCT npi) FILTER (is_fraud = 1) AS n_positive_providers,
    count(line_no) AS n_lines,
    count(line_no) FILTER (is_fraud = 1) AS n_positive_lines,
    count(DISTINCT drug_name) AS n_drugs
FROM (VALUES ('train'), ('valid')) AS sides (split)
LEFT JOIN labelled_claims USING (split)
GROUP BY split
