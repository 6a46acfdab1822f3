-- Distinct training customers kept by the plausibility rule age - job_year > 14 (or job_year unknown).
WITH p AS (
  SELECT DISTINCT id, flag, age,
         CASE WHEN regexp_full_match(job_year, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(job_year AS DOUBLE) END AS job_year
  FROM train_profiles
)
SELECT id, flag, age, job_year FROM p WHERE job_year IS NULL OR age - job_year > 14
