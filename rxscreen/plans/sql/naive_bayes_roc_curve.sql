-- The exact ROC curve of naive Bayes on the validation providers.
-- uses: roc_curves
SELECT * EXCLUDE (ranking) FROM roc_curves WHERE ranking = 'naive_bayes'
