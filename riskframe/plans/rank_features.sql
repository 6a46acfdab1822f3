-- Rank (ties share the lowest) and percent rank of credit limit and asset score per cohort.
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
), cl AS (
  SELECT cohort, id, rank() OVER (PARTITION BY cohort ORDER BY credit_limit) AS r,
         percent_rank() OVER (PARTITION BY cohort ORDER BY credit_limit) AS pct
  FROM prof WHERE credit_limit IS NOT NULL
), a AS (
  SELECT cohort, id, rank() OVER (PARTITION BY cohort ORDER BY asset_score) AS r,
         percent_rank() OVER (PARTITION BY cohort ORDER BY asset_score) AS pct
  FROM prof WHERE asset_score IS NOT NULL
)
SELECT p.cohort, p.id, cl.r AS credit_limit_rank, cl.pct AS credit_limit_pct,
       a.r AS asset_score_rank, a.pct AS asset_score_pct
FROM prof p
LEFT JOIN cl ON cl.cohort = p.cohort AND cl.id = p.id
LEFT JOIN a ON a.cohort = p.cohort AND a.id = p.id
