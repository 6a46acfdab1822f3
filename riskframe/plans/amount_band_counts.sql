-- Large (|amount| >= 1000) and small (< 10) transaction counts per direction.
SELECT cohort, id,
       count(*) FILTER (WHERE abs(cny_trx_amt) >= 1000 AND dat_flg1_cd = 'B') AS large_debit_count,
       count(*) FILTER (WHERE abs(cny_trx_amt) >= 1000 AND dat_flg1_cd = 'C') AS large_credit_count,
       count(*) FILTER (WHERE abs(cny_trx_amt) < 10 AND dat_flg1_cd = 'B') AS small_debit_count,
       count(*) FILTER (WHERE abs(cny_trx_amt) < 10 AND dat_flg1_cd = 'C') AS small_credit_count
FROM (
  SELECT 'train' AS cohort, id, dat_flg1_cd, cny_trx_amt FROM train_trades
  UNION ALL
  SELECT 'score', id, dat_flg1_cd, cny_trx_amt FROM score_trades
) t
GROUP BY cohort, id
