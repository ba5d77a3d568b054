-- The columns that each feed needs, and the kind of value in each.
SELECT feed, kind, unnest(headers) AS header
FROM (VALUES
    ('claims', 'text', [
        'nppes_provider_first_name', 'nppes_provider_last_org_name', 'nppes_provider_city',
        'nppes_provider_state', 'specialty_description', 'drug_name', 'generic_name'
    ]),
    ('claims', 'whole', ['npi', 'total_claim_count', 'total_day_supply']),
    ('claims', 'money', ['total_drug_cost']),
    ('payments', 'text', [
        'Physician_First_Name', 'Physician_Last_Name', 'Recipient_City', 'Recipient_State'
    ]),
    ('payments', 'money', ['Total_Amount_of_Payment_USDollars']),
    ('exclusions', 'text', ['EXCLTYPE']),
    ('exclusions', 'whole', ['NPI']),
    ('summary', 'whole', [
        'npi', 'total_claim_count', 'bene_count', 'brand_claim_count', 'generic_claim_count',
        'lis_claim_count', 'opioid_claim_count', 'la_opioid_claim_count', 'antibiotic_claim_count',
        'antipsych_claim_count_ge65'
    ]),
    ('summary', 'money', ['total_drug_cost']),
    ('summary', 'fraction', ['beneficiary_average_risk_score'])
) AS kinds (feed, kind, headers)
