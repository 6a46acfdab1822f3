-- Per raw table and problem: the table's rows and those that have the problem.
WITH labels AS (
  SELECT id, max(flag) AS label FROM train_profiles GROUP BY id
), profiles AS (
  SELECT 'train_profiles' AS t, id IN (SELECT id FROM score_profiles) AS other_cohort, age, job_year, card_grade_cd, credit_limit, loan_cnt FROM train_profiles
  UNION ALL
  SELECT 'score_profiles', id IN (SELECT id FROM train_profiles), age, job_year, card_grade_cd, credit_limit, loan_cnt FROM score_profiles
), logs AS (
  SELECT 'train_views' AS t, id, flag, unnamed_3 AS tm, NULL AS side, NULL AS amount, NULL AS c1, NULL AS c2 FROM train_views
  UNION ALL SELECT 'score_views', id, NULL, unnamed_2, NULL, NULL, NULL, NULL FROM score_views
  UNION ALL SELECT 'train_trades', id, flag, trx_tm, dat_flg1_cd, cny_trx_amt, trx_cod1_cd, trx_cod2_cd FROM train_trades
  UNION ALL SELECT 'score_trades', id, NULL, trx_tm, dat_flg1_cd, cny_trx_amt, trx_cod1_cd, trx_cod2_cd FROM score_trades
), marked AS (
  SELECT t, unnest([
    {'problem': 'other_cohort', 'bad': other_cohort},
    {'problem': 'bad_number', 'bad': len(list_filter([job_year, card_grade_cd, credit_limit, loan_cnt],
      lambda v: v <> '\N' AND NOT regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?'))) > 0},
    {'problem': 'work_years', 'bad': regexp_full_match(job_year, '[+-]?[0-9]+(\.[0-9]+)?') AND age - try_cast(job_year AS DOUBLE) <= 14}
  ], recursive := true)
  FROM profiles
  UNION ALL
  SELECT t, unnest([
    {'problem': 'no_profile', 'bad': id NOT IN (SELECT id FROM train_profiles WHERE t LIKE 'train%' UNION ALL SELECT id FROM score_profiles WHERE t LIKE 'score%')},
    {'problem': 'no_time', 'bad': tm IS NULL OR NOT regexp_full_match(tm, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') OR try_cast(tm AS TIMESTAMP) IS NULL},
    {'problem': 'wrong_label', 'bad': flag <> label},
    {'problem': 'wrong_sign', 'bad': (side = 'B' AND amount > 0) OR (side = 'C' AND amount < 0)},
    {'problem': 'wrong_category', 'bad': c2 // 100 <> c1}
  ], recursive := true)
  FROM logs LEFT JOIN labels USING (id)
), repeats AS (
  SELECT 'train_profiles' AS t, (SELECT count(*) FROM train_profiles) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM train_profiles)) AS different
  UNION ALL SELECT 'score_profiles', (SELECT count(*) FROM score_profiles), (SELECT count(*) FROM (SELECT DISTINCT * FROM score_profiles))
  UNION ALL SELECT 'train_views', (SELECT count(*) FROM train_views), (SELECT count(*) FROM (SELECT DISTINCT * FROM train_views))
  UNION ALL SELECT 'score_views', (SELECT count(*) FROM score_views), (SELECT count(*) FROM (SELECT DISTINCT * FROM score_views))
  UNION ALL SELECT 'train_trades', (SELECT count(*) FROM train_trades), (SELECT count(*) FROM (SELECT DISTINCT * FROM train_trades))
  UNION ALL SELECT 'score_trades', (SELECT count(*) FROM score_trades), (SELECT count(*) FROM (SELECT DISTINCT * FROM score_trades))
)
SELECT t AS table_name, problem, count(*) AS table_rows, count(*) FILTER (WHERE bad) AS bad_rows
FROM marked
WHERE NOT (problem = 'wrong_label' AND t LIKE 'score%') AND NOT (problem IN ('wrong_sign', 'wrong_category') AND t LIKE '%views')
GROUP BY t, problem
UNION ALL
SELECT t, 'repeated', n, n - different FROM repeats
