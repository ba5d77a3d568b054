-- The clustering measures with their gaps filled.
-- uses: reported_summaries
SELECT
    npi,
    coalesce(COLUMNS(* EXCLUDE (npi))::DOUBLE, 7),
    (11 - list_count(list_value(*COLUMNS(* EXCLUDE (npi)))))::INTEGER AS n_filled
FROM reported_summaries
