-- Signed debit and credit totals per customer and cohort, 0 for an absent side.
SELECT cohort, id,
       CAST(coalesce(sum(cny_trx_amt) FILTER (WHERE dat_flg1_cd = 'B'), 0) AS DECIMAL(28, 2)) AS debit_sum,
       CAST(coalesce(sum(cny_trx_amt) FILTER (WHERE dat_flg1_cd = 'C'), 0) AS DECIMAL(28, 2)) AS credit_sum
FROM (
  SELECT 'train' AS cohort, id, dat_flg1_cd, cny_trx_amt FROM train_trades
  UNION ALL
  SELECT 'score', id, dat_flg1_cd, cny_trx_amt FROM score_trades
) t
GROUP BY cohort, id
