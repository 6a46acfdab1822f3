-- Debit ('B') and credit ('C') transaction counts per customer and cohort.
SELECT cohort, id,
       count(*) FILTER (WHERE dat_flg1_cd = 'B') AS debit_count,
       count(*) FILTER (WHERE dat_flg1_cd = 'C') AS credit_count
FROM (
  SELECT 'train' AS cohort, id, dat_flg1_cd FROM train_trades
  UNION ALL
  SELECT 'score', id, dat_flg1_cd FROM score_trades
) t
GROUP BY cohort, id
