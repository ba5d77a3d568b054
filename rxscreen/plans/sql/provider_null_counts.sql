-- The gaps in each column of the labelled providers.
-- uses: unfilled_providers
SELECT column_name, n_rows, n_null
FROM (
    UNPIVOT (SELECT count(*) AS n_rows, count(*) - count(COLUMNS(*)) FROM unfilled_providers)
    ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_null
)
