-- The largest gap between the two years' distributions of each feature.
-- uses: yearly_feature_values
SELECT
    feature,
    count(*) FILTER (year = 'base') AS n_base,
    count(*) FILTER (year = 'new') AS n_new,
    avg(value) FILTER (year = 'base') AS mean_base,
    avg(value) FILTER (year = 'new') AS mean_new,
    max(abs(base_share - new_share)) AS ks_distance
FROM (
    SELECT
        *,
        count_if(year = 'base') OVER rising
            / nullif(count_if(year = 'base') OVER whole, 0) AS base_share,
        count_if(year = 'new') OVER rising
            / nullif(count_if(year = 'new') OVER whole, 0) AS new_share
    FROM yearly_feature_values
    WINDOW whole AS (PARTITION BY feature),
        rising AS (PARTITION BY feature ORDER BY round(value, 9))
)
GROUP BY feature
