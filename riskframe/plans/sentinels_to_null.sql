-- Training profiles with the two-character marker \N turned into null in every text column.
SELECT nullif(id, '\N') AS id, flag, nullif(gdr_cd, '\N') AS gdr_cd, age,
       nullif(mrg_situ_cd, '\N') AS mrg_situ_cd, nullif(edu_deg_cd, '\N') AS edu_deg_cd,
       nullif(acdm_deg_cd, '\N') AS acdm_deg_cd, nullif(deg_cd, '\N') AS deg_cd,
       nullif(job_year, '\N') AS job_year, card_cnt, nullif(card_grade_cd, '\N') AS card_grade_cd,
       nullif(credit_limit, '\N') AS credit_limit, nullif(loan_cnt, '\N') AS loan_cnt,
       asset_score, login_days
FROM train_profiles
