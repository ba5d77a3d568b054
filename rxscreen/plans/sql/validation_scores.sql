-- The naive Bayes scores of the validation providers.
-- uses: naive_bayes_scores
SELECT * FROM naive_bayes_scores WHERE split = 'valid'
