-- Ordered stratified folds: per class, ascending ids cut into 5 contiguous runs, larger runs first.
WITH p AS (
  SELECT DISTINCT id, flag, age,
         CASE WHEN regexp_full_match(job_year, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(job_year AS DOUBLE) END AS job_year
  FROM train_profiles
), k AS (
  SELECT id, flag,
         row_number() OVER (PARTITION BY flag ORDER BY id) - 1 AS pos,
         count(*) OVER (PARTITION BY flag) AS n
  FROM p WHERE job_year IS NULL OR age - job_year > 14
), f AS (
  SELECT id, flag, pos, n // 5 AS q, n % 5 AS r FROM k
)
SELECT id, flag,
       CAST(CASE WHEN pos < r * (q + 1) THEN pos // (q + 1) ELSE r + (pos - r * (q + 1)) // q END AS INTEGER) AS fold
FROM f
