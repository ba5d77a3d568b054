-- The exact ROC curve of ranking providers by drug cost.
-- uses: roc_curves
SELECT * EXCLUDE (ranking) FROM roc_curves WHERE ranking = 'cost'
