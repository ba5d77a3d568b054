-- The profile ids that shared names and places chain together.
-- uses: yearly_payments
WITH RECURSIVE
aliases AS (
    SELECT DISTINCT physician_profile_id AS id, first_name, last_name, city, state
    FROM yearly_payments
    WHERE year = 'base' AND physician_profile_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.id, b.id AS other
    FROM aliases AS a
    JOIN aliases AS b USING (first_name, last_name, city, state)
),
reached (id, origin) AS (
    SELECT id, id FROM aliases
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
)
SELECT
    physician_profile_id, group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    coalesce(sum(amount) OVER (PARTITION BY group_id), 0)::DOUBLE AS group_payment_sum
FROM (SELECT id AS physician_profile_id, min(origin) AS group_id FROM reached GROUP BY id)
JOIN (
    SELECT physician_profile_id, sum(total_amount_of_payment_usdollars) AS amount
    FROM payments
    GROUP BY ALL
) USING (physician_profile_id)
