-- The label-free features in long form.
-- uses: yearly_features
UNPIVOT (SELECT * EXCLUDE (specialty, state) FROM yearly_features)
ON COLUMNS(* EXCLUDE (year, npi)) INTO NAME feature VALUE value
