-- Per cohort and numeric attribute: count, mean, sample deviation, min, exact quartiles, max.
WITH prof AS (
  WITH raw AS (
    SELECT DISTINCT 'train' AS cohort, id, flag, gdr_cd, age, mrg_situ_cd, edu_deg_cd, acdm_deg_cd, deg_cd,
           job_year, card_cnt, card_grade_cd, credit_limit, loan_cnt, asset_score, login_days
    FROM train_profiles
    UNION ALL
    SELECT DISTINCT 'score', id, CAST(NULL AS INTEGER), gdr_cd, age, mrg_situ_cd, edu_deg_cd, acdm_deg_cd, deg_cd,
           job_year, card_cnt, card_grade_cd, credit_limit, loan_cnt, asset_score, login_days
    FROM score_profiles
  )
  SELECT cohort, id, flag, nullif(gdr_cd, '\N') AS gdr_cd, age,
         nullif(mrg_situ_cd, '\N') AS mrg_situ_cd, nullif(edu_deg_cd, '\N') AS edu_deg_cd,
         nullif(acdm_deg_cd, '\N') AS acdm_deg_cd, nullif(deg_cd, '\N') AS deg_cd,
         CASE WHEN regexp_full_match(job_year, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(job_year AS DOUBLE) END AS job_year,
         card_cnt,
         CASE WHEN regexp_full_match(card_grade_cd, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(card_grade_cd AS DOUBLE) END AS card_grade_cd,
         CASE WHEN regexp_full_match(credit_limit, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(credit_limit AS DOUBLE) END AS credit_limit,
         CASE WHEN regexp_full_match(loan_cnt, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(loan_cnt AS DOUBLE) END AS loan_cnt,
         asset_score, login_days
  FROM raw
), u AS (
  SELECT cohort, 'age' AS column_name, CAST(age AS DOUBLE) AS v FROM prof
  UNION ALL SELECT cohort, 'card_cnt' AS column_name, CAST(card_cnt AS DOUBLE) AS v FROM prof
  UNION ALL SELECT cohort, 'asset_score' AS column_name, CAST(asset_score AS DOUBLE) AS v FROM prof
  UNION ALL SELECT cohort, 'login_days' AS column_name, CAST(login_days AS DOUBLE) AS v FROM prof
  UNION ALL SELECT cohort, 'job_year' AS column_name, CAST(job_year AS DOUBLE) AS v FROM prof
  UNION ALL SELECT cohort, 'card_grade_cd' AS column_name, CAST(card_grade_cd AS DOUBLE) AS v FROM prof
  UNION ALL SELECT cohort, 'credit_limit' AS column_name, CAST(credit_limit AS DOUBLE) AS v FROM prof
  UNION ALL SELECT cohort, 'loan_cnt' AS column_name, CAST(loan_cnt AS DOUBLE) AS v FROM prof
)
SELECT cohort, column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM u GROUP BY cohort, column_name
