-- Both cohorts' profiles without deg_cd, every row and value unchanged.
SELECT 'train' AS cohort, id, flag, gdr_cd, age, mrg_situ_cd, edu_deg_cd, acdm_deg_cd, job_year,
       card_cnt, card_grade_cd, credit_limit, loan_cnt, asset_score, login_days
FROM train_profiles
UNION ALL
SELECT 'score', id, CAST(NULL AS INTEGER), gdr_cd, age, mrg_situ_cd, edu_deg_cd, acdm_deg_cd, job_year,
       card_cnt, card_grade_cd, credit_limit, loan_cnt, asset_score, login_days
FROM score_profiles
