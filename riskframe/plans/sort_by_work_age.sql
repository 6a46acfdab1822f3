-- Training customers with known years employed, ordered by age minus years employed, then id.
WITH p AS (
  SELECT DISTINCT id, age,
         CASE WHEN regexp_full_match(job_year, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(job_year AS DOUBLE) END AS job_year
  FROM train_profiles
)
SELECT id, age, job_year, age - job_year AS work_age,
       row_number() OVER (ORDER BY age - job_year, id) AS position
FROM p WHERE job_year IS NOT NULL
