-- Both cohorts' transactions with typed time and renamed code columns.
SELECT cohort, id, dat_flg1_cd AS direction, dat_flg3_cd AS channel, trx_cod1_cd AS category1,
       trx_cod2_cd AS category2,
       CASE WHEN regexp_full_match(trx_tm, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(trx_tm, '%Y-%m-%d %H:%M:%S') END AS trx_ts,
       cny_trx_amt AS amount
FROM (
  SELECT 'train' AS cohort, id, dat_flg1_cd, dat_flg3_cd, trx_cod1_cd, trx_cod2_cd, trx_tm, cny_trx_amt FROM train_trades
  UNION ALL
  SELECT 'score', id, dat_flg1_cd, dat_flg3_cd, trx_cod1_cd, trx_cod2_cd, trx_tm, cny_trx_amt FROM score_trades
) raw
