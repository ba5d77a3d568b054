-- The condensed cells of each year and provider.
-- uses: yearly_statistics, yearly_cells
SELECT
    year, npi,
    count(value) AS n_features,
    CASE WHEN sum(value) > -1 THEN log10(1 + sum(value)::DOUBLE) ELSE 0 END AS drug_sum,
    CASE WHEN sum(value) > -count(value) THEN log10(1 + avg(value)) END AS drug_mean,
    var_samp(value) AS drug_variance
FROM yearly_statistics
LEFT JOIN yearly_cells USING (year, npi)
GROUP BY year, npi
