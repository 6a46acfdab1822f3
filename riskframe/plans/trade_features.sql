-- The 23 transaction features per cohort and customer of the transaction logs.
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
