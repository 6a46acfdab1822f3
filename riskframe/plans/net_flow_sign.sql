-- Net cash flow and its sign class: 'A' for zero or positive, 'B' for negative.
WITH n AS (
  SELECT cohort, id,
         CAST(coalesce(sum(cny_trx_amt) FILTER (WHERE dat_flg1_cd = 'B'), 0)
              + coalesce(sum(cny_trx_amt) FILTER (WHERE dat_flg1_cd = 'C'), 0) AS DECIMAL(29, 2)) AS net_flow
  FROM (
    SELECT 'train' AS cohort, id, dat_flg1_cd, cny_trx_amt FROM train_trades
    UNION ALL
    SELECT 'score', id, dat_flg1_cd, cny_trx_amt FROM score_trades
  ) t
  GROUP BY cohort, id
)
SELECT cohort, id, net_flow, CASE WHEN net_flow >= 0 THEN 'A' ELSE 'B' END AS sign_class FROM n
