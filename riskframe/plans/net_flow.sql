-- Net cash flow per customer and cohort: debit total plus credit total.
SELECT cohort, id,
       CAST(coalesce(sum(cny_trx_amt) FILTER (WHERE dat_flg1_cd = 'B'), 0)
            + coalesce(sum(cny_trx_amt) FILTER (WHERE dat_flg1_cd = 'C'), 0) AS DECIMAL(29, 2)) AS net_flow
FROM (
  SELECT 'train' AS cohort, id, dat_flg1_cd, cny_trx_amt FROM train_trades
  UNION ALL
  SELECT 'score', id, dat_flg1_cd, cny_trx_amt FROM score_trades
) t
GROUP BY cohort, id
