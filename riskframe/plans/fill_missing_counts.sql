-- Per training customer: view and trade counts and direction totals, 0 when absent.
WITH p AS (SELECT DISTINCT id FROM train_profiles),
v AS (SELECT id, count(*) AS view_count FROM train_views GROUP BY id),
t AS (
  SELECT id, count(*) AS txn_count,
         sum(cny_trx_amt) FILTER (WHERE dat_flg1_cd = 'B') AS debit_sum,
         sum(cny_trx_amt) FILTER (WHERE dat_flg1_cd = 'C') AS credit_sum
  FROM train_trades GROUP BY id
)
SELECT p.id,
       coalesce(v.view_count, 0) AS view_count,
       coalesce(t.txn_count, 0) AS txn_count,
       CAST(coalesce(t.debit_sum, 0) AS DECIMAL(28, 2)) AS debit_sum,
       CAST(coalesce(t.credit_sum, 0) AS DECIMAL(28, 2)) AS credit_sum
FROM p LEFT JOIN v USING (id) LEFT JOIN t USING (id)
