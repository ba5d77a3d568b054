-- The first five lines in file order.
-- uses: drug_lines
SELECT * FROM drug_lines ORDER BY line_no LIMIT 5
