-- The specialties that have excluded training providers.
-- uses: specialty_weights
SELECT specialty, spec_weight FROM specialty_weights WHERE spec_weight > 0
