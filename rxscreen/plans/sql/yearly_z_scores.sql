-- Each model feature of each year and provider, scaled by the base year's training providers.
-- uses: yearly_model_features, provider_sides
WITH cells AS (
    UNPIVOT (
        SELECT * EXCLUDE (specialty, state, drug_mean, drug_variance) FROM yearly_model_features
    )
    ON COLUMNS(* EXCLUDE (year, npi)) INTO NAME feature VALUE value
)
SELECT year, npi, feature, (value - mean) / deviation AS z
FROM cells
JOIN (
    SELECT
        feature,
        if(min(value) = max(value), min(value), favg(value)) AS mean,
        if(min(value) = max(value), 1, stddev_pop(value)) AS deviation
    FROM cells
    JOIN provider_sides USING (npi)
    WHERE year = 'base' AND split = 'train'
    GROUP BY feature
) USING (feature)
