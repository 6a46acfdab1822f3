-- Earliest and latest readable transaction time per customer and cohort.
WITH t AS (
  SELECT 'train' AS cohort, id, trx_tm FROM train_trades
  UNION ALL
  SELECT 'score', id, trx_tm FROM score_trades
)
SELECT cohort, id,
       min(CASE WHEN regexp_full_match(trx_tm, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(trx_tm, '%Y-%m-%d %H:%M:%S') END) AS first_ts,
       max(CASE WHEN regexp_full_match(trx_tm, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(trx_tm, '%Y-%m-%d %H:%M:%S') END) AS last_ts
FROM t
GROUP BY cohort, id
