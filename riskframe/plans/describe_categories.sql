-- Per cohort and categorical code: non-missing count, distinct values, top value (lowest on ties) and its count.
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
  SELECT cohort, 'gdr_cd' AS column_name, gdr_cd AS v FROM prof
  UNION ALL SELECT cohort, 'mrg_situ_cd' AS column_name, mrg_situ_cd AS v FROM prof
  UNION ALL SELECT cohort, 'edu_deg_cd' AS column_name, edu_deg_cd AS v FROM prof
  UNION ALL SELECT cohort, 'acdm_deg_cd' AS column_name, acdm_deg_cd AS v FROM prof
  UNION ALL SELECT cohort, 'deg_cd' AS column_name, deg_cd AS v FROM prof
), c AS (
  SELECT cohort, column_name, v, count(*) AS n FROM u GROUP BY cohort, column_name, v
), r AS (
  SELECT *, row_number() OVER (PARTITION BY cohort, column_name ORDER BY v IS NULL, n DESC, v) AS rn FROM c
)
SELECT cohort, column_name,
       CAST(coalesce(sum(n) FILTER (WHERE v IS NOT NULL), 0) AS BIGINT) AS non_null_count,
       count(*) FILTER (WHERE v IS NOT NULL) AS distinct_count,
       max(v) FILTER (WHERE rn = 1 AND v IS NOT NULL) AS top_value,
       max(n) FILTER (WHERE rn = 1 AND v IS NOT NULL) AS top_count
FROM r GROUP BY cohort, column_name
