-- Training transactions with a readable time whose hour is >= 23 or <= 6.
WITH t AS (
  SELECT *, hour(CASE WHEN regexp_full_match(trx_tm, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                      THEN try_strptime(trx_tm, '%Y-%m-%d %H:%M:%S') END) AS h
  FROM train_trades
)
SELECT id, flag, dat_flg1_cd, dat_flg3_cd, trx_cod1_cd, trx_cod2_cd, trx_tm, cny_trx_amt,
       CAST(h AS INTEGER) AS hour
FROM t
WHERE h >= 23 OR h <= 6
