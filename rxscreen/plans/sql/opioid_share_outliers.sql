-- Each provider's opioid share as a z-score within its specialty.
SELECT
    *,
    count(*) OVER peers AS n_peers,
    avg(opioid_share) OVER peers AS peer_mean,
    CASE
        WHEN min(opioid_share) OVER peers < max(opioid_share) OVER peers
            THEN (opioid_share - peer_mean) / stddev_samp(opioid_share) OVER peers
    END AS z_score,
    coalesce(round(z_score, 9) > 3, false) AS is_outlier
FROM (
    SELECT
        npi,
        specialty_description AS specialty,
        opioid_claim_count / total_claim_count AS opioid_share
    FROM provider_summary
    WHERE specialty IS NOT NULL AND opioid_claim_count IS NOT NULL AND total_claim_count > 0
)
WINDOW peers AS (PARTITION BY specialty)
