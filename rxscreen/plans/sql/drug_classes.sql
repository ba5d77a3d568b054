-- The training values of each drug, measure and class.
-- uses: yearly_measures, labelled_claims
SELECT
    m.drug_name, measure, is_fraud,
    count(*) AS n,
    sum(value) AS total,
    (sum(value) * 100)::DOUBLE / count(*) / 100 AS mean,
    if(min(value) = max(value), 0, var_samp(value)) AS variance
FROM yearly_measures AS m
JOIN labelled_claims USING (line_no)
WHERE year = 'base' AND split = 'train'
GROUP BY ALL
