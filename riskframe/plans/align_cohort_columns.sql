-- Indicator columns shared by both cohorts: non-null levels present in both.
WITH cft AS (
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
  ), vf AS (
    WITH t AS (
      SELECT cohort, id, page_no,
             CASE WHEN regexp_full_match(tm, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(tm, '%Y-%m-%d %H:%M:%S') END AS ts
      FROM (
        SELECT 'train' AS cohort, id, page_no, unnamed_3 AS tm FROM train_views
        UNION ALL
        SELECT 'score', id, page_no, unnamed_2 FROM score_views
      ) raw
    ), per AS (
      SELECT cohort, id, count(*) AS view_count,
             min(CAST(ts AS DATE)) AS first_date, max(CAST(ts AS DATE)) AS last_date,
             count(*) FILTER (WHERE hour(ts) >= 23 OR hour(ts) <= 6) AS view_offhours_count
      FROM t GROUP BY cohort, id
    ), pages AS (
      SELECT cohort, id, page_no,
             row_number() OVER (PARTITION BY cohort, id ORDER BY count(*) DESC, page_no) AS rn
      FROM t WHERE page_no IS NOT NULL GROUP BY cohort, id, page_no
    ), anchors AS (
      SELECT cohort, min(CAST(ts AS DATE)) AS a_first, max(CAST(ts AS DATE)) AS a_last FROM t GROUP BY cohort
    )
    SELECT per.cohort, per.id, per.view_count, pages.page_no AS top_page,
           CAST(date_diff('day', per.last_date, anchors.a_last) AS INTEGER) AS view_recency_days,
           CAST(date_diff('day', anchors.a_first, per.first_date) AS INTEGER) AS view_onset_days,
           per.view_offhours_count,
           per.view_offhours_count / per.view_count AS view_offhours_rate
    FROM per
    JOIN anchors USING (cohort)
    LEFT JOIN pages ON pages.cohort = per.cohort AND pages.id = per.id AND pages.rn = 1
  ), tf AS (
    WITH t AS (
      SELECT cohort, id, dat_flg1_cd AS dir, dat_flg3_cd AS channel, trx_cod1_cd AS category, cny_trx_amt AS amt,
             CASE WHEN regexp_full_match(trx_tm, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(trx_tm, '%Y-%m-%d %H:%M:%S') END AS ts
      FROM (
        SELECT 'train' AS cohort, id, dat_flg1_cd, dat_flg3_cd, trx_cod1_cd, trx_tm, cny_trx_amt FROM train_trades
        UNION ALL
        SELECT 'score', id, dat_flg1_cd, dat_flg3_cd, trx_cod1_cd, trx_tm, cny_trx_amt FROM score_trades
      ) raw
    ), per AS (
      SELECT cohort, id,
             count(*) AS txn_count,
             count(*) FILTER (WHERE dir = 'B') AS debit_count,
             count(*) FILTER (WHERE dir = 'C') AS credit_count,
             count(*) FILTER (WHERE abs(amt) >= 1000 AND dir = 'B') AS large_debit_count,
             count(*) FILTER (WHERE abs(amt) >= 1000 AND dir = 'C') AS large_credit_count,
             count(*) FILTER (WHERE abs(amt) < 10 AND dir = 'B') AS small_debit_count,
             count(*) FILTER (WHERE abs(amt) < 10 AND dir = 'C') AS small_credit_count,
             CAST(coalesce(sum(amt) FILTER (WHERE dir = 'B'), 0) AS DECIMAL(28, 2)) AS debit_sum,
             CAST(coalesce(sum(amt) FILTER (WHERE dir = 'C'), 0) AS DECIMAL(28, 2)) AS credit_sum,
             count(*) FILTER (WHERE hour(ts) >= 23 OR hour(ts) <= 6) AS txn_offhours_count,
             min(CAST(ts AS DATE)) AS first_date, max(CAST(ts AS DATE)) AS last_date
      FROM t GROUP BY cohort, id
    ), ch AS (
      SELECT cohort, id, channel AS v,
             row_number() OVER (PARTITION BY cohort, id ORDER BY count(*) DESC, channel) AS rn
      FROM t WHERE channel IS NOT NULL GROUP BY cohort, id, channel
    ), ca AS (
      SELECT cohort, id, category AS v,
             row_number() OVER (PARTITION BY cohort, id ORDER BY count(*) DESC, category) AS rn
      FROM t WHERE category IS NOT NULL GROUP BY cohort, id, category
    ), anchors AS (
      SELECT cohort, min(CAST(ts AS DATE)) AS a_first, max(CAST(ts AS DATE)) AS a_last FROM t GROUP BY cohort
    )
    SELECT per.cohort, per.id, txn_count, debit_count, credit_count,
           large_debit_count, large_credit_count, small_debit_count, small_credit_count,
           debit_sum, credit_sum,
           CAST(debit_sum + credit_sum AS DECIMAL(29, 2)) AS net_flow,
           debit_sum + credit_sum >= 0 AS net_nonnegative,
           ch.v AS top_channel, ca.v AS top_category,
           txn_offhours_count,
           CAST(date_diff('day', last_date, anchors.a_last) AS INTEGER) AS txn_recency_days,
           CAST(date_diff('day', anchors.a_first, first_date) AS INTEGER) AS txn_onset_days,
           txn_offhours_count / txn_count AS txn_offhours_rate,
           large_debit_count / txn_count AS large_debit_rate,
           large_credit_count / txn_count AS large_credit_rate,
           large_credit_count / txn_count - large_debit_count / txn_count AS large_rate_gap,
           abs(large_credit_count / txn_count - large_debit_count / txn_count) AS large_rate_gap_abs,
           (large_debit_count + large_credit_count) / txn_count AS large_rate,
           CASE WHEN debit_count + credit_count > 0 THEN debit_count / (debit_count + credit_count) END AS debit_share
    FROM per
    JOIN anchors USING (cohort)
    LEFT JOIN ch ON ch.cohort = per.cohort AND ch.id = per.id AND ch.rn = 1
    LEFT JOIN ca ON ca.cohort = per.cohort AND ca.id = per.id AND ca.rn = 1
  )
  SELECT p.cohort, p.id, p.flag, p.gdr_cd, p.age, p.mrg_situ_cd, p.edu_deg_cd, p.acdm_deg_cd, p.job_year,
         p.card_cnt, p.card_grade_cd, p.credit_limit, p.loan_cnt, p.asset_score, p.login_days,
         vf.view_count, vf.top_page, vf.view_recency_days, vf.view_onset_days, vf.view_offhours_count,
         vf.view_offhours_rate, vf.id IS NULL AS views_missing,
         tf.txn_count, tf.debit_count, tf.credit_count, tf.large_debit_count, tf.large_credit_count,
         tf.small_debit_count, tf.small_credit_count, tf.debit_sum, tf.credit_sum, tf.net_flow,
         tf.net_nonnegative, tf.top_channel, tf.top_category, tf.txn_offhours_count, tf.txn_recency_days,
         tf.txn_onset_days, tf.txn_offhours_rate, tf.large_debit_rate, tf.large_credit_rate,
         tf.large_rate_gap, tf.large_rate_gap_abs, tf.large_rate, tf.debit_share,
         tf.id IS NULL AS txns_missing
  FROM prof p
  LEFT JOIN vf ON vf.cohort = p.cohort AND vf.id = p.id
  LEFT JOIN tf ON tf.cohort = p.cohort AND tf.id = p.id
  WHERE p.cohort = 'score' OR p.job_year IS NULL OR p.age - p.job_year > 14
), u AS (
  SELECT cohort, id, 'top_category' AS column_name, CAST(top_category AS VARCHAR) AS level FROM cft
  UNION ALL SELECT cohort, id, 'views_missing' AS column_name, CAST(views_missing AS VARCHAR) AS level FROM cft
  UNION ALL SELECT cohort, id, 'txns_missing' AS column_name, CAST(txns_missing AS VARCHAR) AS level FROM cft
  UNION ALL SELECT cohort, id, 'edu_deg_cd' AS column_name, CAST(edu_deg_cd AS VARCHAR) AS level FROM cft
  UNION ALL SELECT cohort, id, 'net_nonnegative' AS column_name, CAST(net_nonnegative AS VARCHAR) AS level FROM cft
  UNION ALL SELECT cohort, id, 'gdr_cd' AS column_name, CAST(gdr_cd AS VARCHAR) AS level FROM cft
  UNION ALL SELECT cohort, id, 'mrg_situ_cd' AS column_name, CAST(mrg_situ_cd AS VARCHAR) AS level FROM cft
  UNION ALL SELECT cohort, id, 'acdm_deg_cd' AS column_name, CAST(acdm_deg_cd AS VARCHAR) AS level FROM cft
  UNION ALL SELECT cohort, id, 'top_channel' AS column_name, CAST(top_channel AS VARCHAR) AS level FROM cft
  UNION ALL SELECT cohort, id, 'top_page' AS column_name, CAST(top_page AS VARCHAR) AS level FROM cft
), vocab AS (
  SELECT cohort, column_name, level, count(*) AS customers FROM u GROUP BY cohort, column_name, level
), shared AS (
  SELECT column_name AS source_column, level, column_name || '_' || level AS feature
  FROM vocab WHERE level IS NOT NULL GROUP BY column_name, level HAVING count(DISTINCT cohort) = 2
)
SELECT source_column, level, feature FROM shared
