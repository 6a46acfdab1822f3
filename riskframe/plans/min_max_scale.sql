-- Numeric attributes scaled to [-1, 1] with the training cohort's min and max, both cohorts.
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
), s AS (
  SELECT min(CAST(age AS DOUBLE)) AS mn_age, max(CAST(age AS DOUBLE)) AS mx_age, min(CAST(login_days AS DOUBLE)) AS mn_login_days, max(CAST(login_days AS DOUBLE)) AS mx_login_days, min(CAST(asset_score AS DOUBLE)) AS mn_asset_score, max(CAST(asset_score AS DOUBLE)) AS mx_asset_score, min(CAST(credit_limit AS DOUBLE)) AS mn_credit_limit, max(CAST(credit_limit AS DOUBLE)) AS mx_credit_limit FROM prof WHERE cohort = 'train'
)
SELECT cohort, id,
       CASE WHEN age IS NULL THEN NULL WHEN s.mx_age = s.mn_age THEN -1.0 ELSE -1 + 2 * (CAST(age AS DOUBLE) - s.mn_age) / (s.mx_age - s.mn_age) END AS age_scaled,
       CASE WHEN login_days IS NULL THEN NULL WHEN s.mx_login_days = s.mn_login_days THEN -1.0 ELSE -1 + 2 * (CAST(login_days AS DOUBLE) - s.mn_login_days) / (s.mx_login_days - s.mn_login_days) END AS login_days_scaled,
       CASE WHEN asset_score IS NULL THEN NULL WHEN s.mx_asset_score = s.mn_asset_score THEN -1.0 ELSE -1 + 2 * (CAST(asset_score AS DOUBLE) - s.mn_asset_score) / (s.mx_asset_score - s.mn_asset_score) END AS asset_score_scaled,
       CASE WHEN credit_limit IS NULL THEN NULL WHEN s.mx_credit_limit = s.mn_credit_limit THEN -1.0 ELSE -1 + 2 * (CAST(credit_limit AS DOUBLE) - s.mn_credit_limit) / (s.mx_credit_limit - s.mn_credit_limit) END AS credit_limit_scaled
FROM prof, s
