-- The drugs in the training claims.
-- uses: drug_class_groups
SELECT
    drug_name,
    sum(n * (1 - is_fraud))::BIGINT AS n0,
    sum(n * is_fraud)::BIGINT AS n1,
    count(*) = 2 AS in_both_classes
FROM drug_class_groups
GROUP BY drug_name
