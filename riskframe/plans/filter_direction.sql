-- Training transactions whose direction is exactly 'B'.
SELECT id, flag, dat_flg1_cd, dat_flg3_cd, trx_cod1_cd, trx_cod2_cd, trx_tm, cny_trx_amt
FROM train_trades
WHERE dat_flg1_cd = 'B'
