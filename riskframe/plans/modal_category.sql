-- Most frequent payment method and level-1 category per customer; lowest value wins ties.
WITH t AS (
  SELECT 'train' AS cohort, id, dat_flg3_cd, trx_cod1_cd FROM train_trades
  UNION ALL
  SELECT 'score', id, dat_flg3_cd, trx_cod1_cd FROM score_trades
), ids AS (
  SELECT DISTINCT cohort, id FROM t
), ch AS (
  SELECT cohort, id, dat_flg3_cd AS v,
         row_number() OVER (PARTITION BY cohort, id ORDER BY count(*) DESC, dat_flg3_cd) AS rn
  FROM t WHERE dat_flg3_cd IS NOT NULL GROUP BY cohort, id, dat_flg3_cd
), ca AS (
  SELECT cohort, id, trx_cod1_cd AS v,
         row_number() OVER (PARTITION BY cohort, id ORDER BY count(*) DESC, trx_cod1_cd) AS rn
  FROM t WHERE trx_cod1_cd IS NOT NULL GROUP BY cohort, id, trx_cod1_cd
)
SELECT ids.cohort, ids.id, ch.v AS top_channel, ca.v AS top_category
FROM ids
LEFT JOIN ch ON ch.cohort = ids.cohort AND ch.id = ids.id AND ch.rn = 1
LEFT JOIN ca ON ca.cohort = ids.cohort AND ca.id = ids.id AND ca.rn = 1
