-- Training and scoring profiles appended with a cohort column; flag is null for scoring.
SELECT 'train' AS cohort, id, flag, gdr_cd, age, mrg_situ_cd, edu_deg_cd, acdm_deg_cd, deg_cd, job_year,
       card_cnt, card_grade_cd, credit_limit, loan_cnt, asset_score, login_days
FROM train_profiles
UNION ALL
SELECT 'score', id, CAST(NULL AS INTEGER), gdr_cd, age, mrg_situ_cd, edu_deg_cd, acdm_deg_cd, deg_cd, job_year,
       card_cnt, card_grade_cd, credit_limit, loan_cnt, asset_score, login_days
FROM score_profiles
