-- Training profiles without academic-level code 'Z'; null codes are kept.
SELECT * FROM train_profiles WHERE acdm_deg_cd IS NULL OR acdm_deg_cd NOT IN ('Z')
