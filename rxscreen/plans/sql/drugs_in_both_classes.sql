-- The drugs that training providers of both classes prescribe.
-- uses: drug_class_groups
SELECT drug_name FROM drug_class_groups WHERE is_fraud = 0
INTERSECT
SELECT drug_name FROM drug_class_groups WHERE is_fraud = 1
