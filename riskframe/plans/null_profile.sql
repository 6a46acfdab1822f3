-- Missing values per profile column and cohort; the text \N counts as missing.
SELECT 'train' AS cohort, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL OR id = '\N') AS null_count, count(*) AS row_count FROM train_profiles
UNION ALL
SELECT 'train' AS cohort, 'flag' AS column_name, count(*) FILTER (WHERE flag IS NULL) AS null_count, count(*) AS row_count FROM train_profiles
UNION ALL
SELECT 'train' AS cohort, 'gdr_cd' AS column_name, count(*) FILTER (WHERE gdr_cd IS NULL OR gdr_cd = '\N') AS null_count, count(*) AS row_count FROM train_profiles
UNION ALL
SELECT 'train' AS cohort, 'age' AS column_name, count(*) FILTER (WHERE age IS NULL) AS null_count, count(*) AS row_count FROM train_profiles
UNION ALL
SELECT 'train' AS cohort, 'mrg_situ_cd' AS column_name, count(*) FILTER (WHERE mrg_situ_cd IS NULL OR mrg_situ_cd = '\N') AS null_count, count(*) AS row_count FROM train_profiles
UNION ALL
SELECT 'train' AS cohort, 'edu_deg_cd' AS column_name, count(*) FILTER (WHERE edu_deg_cd IS NULL OR edu_deg_cd = '\N') AS null_count, count(*) AS row_count FROM train_profiles
UNION ALL
SELECT 'train' AS cohort, 'acdm_deg_cd' AS column_name, count(*) FILTER (WHERE acdm_deg_cd IS NULL OR acdm_deg_cd = '\N') AS null_count, count(*) AS row_count FROM train_profiles
UNION ALL
SELECT 'train' AS cohort, 'deg_cd' AS column_name, count(*) FILTER (WHERE deg_cd IS NULL OR deg_cd = '\N') AS null_count, count(*) AS row_count FROM train_profiles
UNION ALL
SELECT 'train' AS cohort, 'job_year' AS column_name, count(*) FILTER (WHERE job_year IS NULL OR job_year = '\N') AS null_count, count(*) AS row_count FROM train_profiles
UNION ALL
SELECT 'train' AS cohort, 'card_cnt' AS column_name, count(*) FILTER (WHERE card_cnt IS NULL) AS null_count, count(*) AS row_count FROM train_profiles
UNION ALL
SELECT 'train' AS cohort, 'card_grade_cd' AS column_name, count(*) FILTER (WHERE card_grade_cd IS NULL OR card_grade_cd = '\N') AS null_count, count(*) AS row_count FROM train_profiles
UNION ALL
SELECT 'train' AS cohort, 'credit_limit' AS column_name, count(*) FILTER (WHERE credit_limit IS NULL OR credit_limit = '\N') AS null_count, count(*) AS row_count FROM train_profiles
UNION ALL
SELECT 'train' AS cohort, 'loan_cnt' AS column_name, count(*) FILTER (WHERE loan_cnt IS NULL OR loan_cnt = '\N') AS null_count, count(*) AS row_count FROM train_profiles
UNION ALL
SELECT 'train' AS cohort, 'asset_score' AS column_name, count(*) FILTER (WHERE asset_score IS NULL) AS null_count, count(*) AS row_count FROM train_profiles
UNION ALL
SELECT 'train' AS cohort, 'login_days' AS column_name, count(*) FILTER (WHERE login_days IS NULL) AS null_count, count(*) AS row_count FROM train_profiles
UNION ALL
SELECT 'score' AS cohort, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL OR id = '\N') AS null_count, count(*) AS row_count FROM score_profiles
UNION ALL
SELECT 'score' AS cohort, 'gdr_cd' AS column_name, count(*) FILTER (WHERE gdr_cd IS NULL OR gdr_cd = '\N') AS null_count, count(*) AS row_count FROM score_profiles
UNION ALL
SELECT 'score' AS cohort, 'age' AS column_name, count(*) FILTER (WHERE age IS NULL) AS null_count, count(*) AS row_count FROM score_profiles
UNION ALL
SELECT 'score' AS cohort, 'mrg_situ_cd' AS column_name, count(*) FILTER (WHERE mrg_situ_cd IS NULL OR mrg_situ_cd = '\N') AS null_count, count(*) AS row_count FROM score_profiles
UNION ALL
SELECT 'score' AS cohort, 'edu_deg_cd' AS column_name, count(*) FILTER (WHERE edu_deg_cd IS NULL OR edu_deg_cd = '\N') AS null_count, count(*) AS row_count FROM score_profiles
UNION ALL
SELECT 'score' AS cohort, 'acdm_deg_cd' AS column_name, count(*) FILTER (WHERE acdm_deg_cd IS NULL OR acdm_deg_cd = '\N') AS null_count, count(*) AS row_count FROM score_profiles
UNION ALL
SELECT 'score' AS cohort, 'deg_cd' AS column_name, count(*) FILTER (WHERE deg_cd IS NULL OR deg_cd = '\N') AS null_count, count(*) AS row_count FROM score_profiles
UNION ALL
SELECT 'score' AS cohort, 'job_year' AS column_name, count(*) FILTER (WHERE job_year IS NULL OR job_year = '\N') AS null_count, count(*) AS row_count FROM score_profiles
UNION ALL
SELECT 'score' AS cohort, 'card_cnt' AS column_name, count(*) FILTER (WHERE card_cnt IS NULL) AS null_count, count(*) AS row_count FROM score_profiles
UNION ALL
SELECT 'score' AS cohort, 'card_grade_cd' AS column_name, count(*) FILTER (WHERE card_grade_cd IS NULL OR card_grade_cd = '\N') AS null_count, count(*) AS row_count FROM score_profiles
UNION ALL
SELECT 'score' AS cohort, 'credit_limit' AS column_name, count(*) FILTER (WHERE credit_limit IS NULL OR credit_limit = '\N') AS null_count, count(*) AS row_count FROM score_profiles
UNION ALL
SELECT 'score' AS cohort, 'loan_cnt' AS column_name, count(*) FILTER (WHERE loan_cnt IS NULL OR loan_cnt = '\N') AS null_count, count(*) AS row_count FROM score_profiles
UNION ALL
SELECT 'score' AS cohort, 'asset_score' AS column_name, count(*) FILTER (WHERE asset_score IS NULL) AS null_count, count(*) AS row_count FROM score_profiles
UNION ALL
SELECT 'score' AS cohort, 'login_days' AS column_name, count(*) FILTER (WHERE login_days IS NULL) AS null_count, count(*) AS row_count FROM score_profiles
