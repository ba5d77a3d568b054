-- The upper-case name and place of each provider who has a complete one.
-- uses: unfilled_providers
SELECT npi, upper(COLUMNS('_name$|^city$|^state$'))
FROM unfilled_providers
WHERE first_name || last_name || city || state IS NOT NULL
