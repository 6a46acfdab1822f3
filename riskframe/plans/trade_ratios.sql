-- The seven transaction ratios per cohort and customer, over the customer's row count.
WITH t AS (
  SELECT cohort, id, dat_flg1_cd AS dir, cny_trx_amt AS amt,
         hour(CASE WHEN regexp_full_match(trx_tm, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(trx_tm, '%Y-%m-%d %H:%M:%S') END) AS h
  FROM (
    SELECT 'train' AS cohort, id, dat_flg1_cd, trx_tm, cny_trx_amt FROM train_trades
    UNION ALL
    SELECT 'score', id, dat_flg1_cd, trx_tm, cny_trx_amt FROM score_trades
  ) raw
), per AS (
  SELECT cohort, id, count(*) AS n,
         count(*) FILTER (WHERE h >= 23 OR h <= 6) AS off,
         count(*) FILTER (WHERE abs(amt) >= 1000 AND dir = 'B') AS ld,
         count(*) FILTER (WHERE abs(amt) >= 1000 AND dir = 'C') AS lc,
         count(*) FILTER (WHERE dir = 'B') AS d,
         count(*) FILTER (WHERE dir = 'C') AS c
  FROM t GROUP BY cohort, id
)
SELECT cohort, id,
       off / n AS txn_offhours_rate,
       ld / n AS large_debit_rate,
       lc / n AS large_credit_rate,
       lc / n - ld / n AS large_rate_gap,
       abs(lc / n - ld / n) AS large_rate_gap_abs,
       (ld + lc) / n AS large_rate,
       CASE WHEN d + c > 0 THEN d / (d + c) END AS debit_share
FROM per
