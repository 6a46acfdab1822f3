-- Joined gender|marital and education|academic categories, parts escaped, null if a part is missing.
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
)
SELECT cohort, id,
       CASE WHEN gdr_cd IS NOT NULL AND mrg_situ_cd IS NOT NULL THEN
         replace(replace(gdr_cd, '\', '\\'), '|', '\|') || '|' || replace(replace(mrg_situ_cd, '\', '\\'), '|', '\|') END AS gender_marital,
       CASE WHEN edu_deg_cd IS NOT NULL AND acdm_deg_cd IS NOT NULL THEN
         replace(replace(edu_deg_cd, '\', '\\'), '|', '\|') || '|' || replace(replace(acdm_deg_cd, '\', '\\'), '|', '\|') END AS education_academic
FROM prof
