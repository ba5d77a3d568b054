-- Each provider's prescribing, payments and label, without gaps.
-- uses: unfilled_providers
SELECT
    npi,
    coalesce(COLUMNS('_name$|^city$|^state$|^specialty$'), 'NA'),
    coalesce(COLUMNS('^total_|^is_fraud$'), 0)
FROM unfilled_providers
