-- Per cohort and numeric text column: values that are present, not \N and not a decimal number.
WITH p AS (
  SELECT 'train' AS cohort, job_year, card_grade_cd, credit_limit, loan_cnt FROM train_profiles
  UNION ALL
  SELECT 'score', job_year, card_grade_cd, credit_limit, loan_cnt FROM score_profiles
), u AS (
  SELECT cohort, 'job_year' AS column_name, job_year AS v FROM p
  UNION ALL SELECT cohort, 'card_grade_cd', card_grade_cd FROM p
  UNION ALL SELECT cohort, 'credit_limit', credit_limit FROM p
  UNION ALL SELECT cohort, 'loan_cnt', loan_cnt FROM p
)
SELECT cohort, column_name,
       count(*) FILTER (WHERE v IS NOT NULL AND v <> '\N' AND NOT regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) AS bad_count,
       count(*) FILTER (WHERE v IS NOT NULL AND v <> '\N') AS checked_count
FROM u
GROUP BY cohort, column_name
