-- Training transactions labelled by absolute amount: small < 10 <= middle < 1000 <= large.
SELECT CASE WHEN abs(cny_trx_amt) < 10 THEN 'small'
            WHEN abs(cny_trx_amt) < 1000 THEN 'middle'
            ELSE 'large' END AS band,
       id, flag, dat_flg1_cd, dat_flg3_cd, trx_cod1_cd, trx_cod2_cd, trx_tm, cny_trx_amt
FROM train_trades
WHERE cny_trx_amt IS NOT NULL
