-- Unmatched recipients and the providers at most one edit of a code point away.
-- uses: payment_totals, provider_names
SELECT
    first_name, last_name, city, state, npi,
    (a <> b)::INTEGER AS edit_distance,
    count(*) OVER (PARTITION BY first_name, last_name, city, state) AS n_candidates,
    total_payment_sum
FROM (
    SELECT
        r.*, npi,
        regexp_extract_all(trim(r.last_name, ' '), '(?s).') AS a,
        regexp_extract_all(trim(p.last_name, ' '), '(?s).') AS b
    FROM (FROM payment_totals ANTI JOIN provider_names USING (first_name, last_name, city, state)) r
    JOIN provider_names AS p ON trim(r.first_name, ' ') = trim(p.first_name, ' ')
        AND trim(r.city, ' ') = trim(p.city, ' ') AND trim(r.state, ' ') = trim(p.state, ' ')
)
WHERE list_bool_or([
    a[:i] = b[:i] AND (a[i + 2:] = b[i + 2:] OR a[i + 1:] = b[i + 2:] OR a[i + 2:] = b[i + 1:])
    FOR i IN range(least(len(a), len(b)) + 1)
])
