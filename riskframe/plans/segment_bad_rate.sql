-- Default rate of training segments: log rows in and out of off hours, customers with and
-- without page views, and plausible customers with transactions and zero debit spending.
WITH v AS (
  SELECT flag, hour(CASE WHEN regexp_full_match(unnamed_3, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                         THEN try_strptime(unnamed_3, '%Y-%m-%d %H:%M:%S') END) AS h
  FROM train_views
), t AS (
  SELECT flag, hour(CASE WHEN regexp_full_match(trx_tm, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                         THEN try_strptime(trx_tm, '%Y-%m-%d %H:%M:%S') END) AS h
  FROM train_trades
), p AS (
  SELECT DISTINCT id, flag, age,
         CASE WHEN regexp_full_match(job_year, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(job_year AS DOUBLE) END AS job_year
  FROM train_profiles
), pv AS (
  SELECT p.*, EXISTS (SELECT 1 FROM train_views w WHERE w.id = p.id) AS has_views FROM p
), d AS (
  SELECT id, coalesce(sum(cny_trx_amt) FILTER (WHERE dat_flg1_cd = 'B'), 0) AS debit FROM train_trades GROUP BY id
), z AS (
  SELECT p.flag FROM p JOIN d USING (id)
  WHERE (p.job_year IS NULL OR p.age - p.job_year > 14) AND d.debit = 0
)
SELECT 'views_all' AS segment, count(*) AS rows,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE flag = 1) / count(*) END AS bad_rate FROM v
UNION ALL
SELECT 'views_offhours', count(*), CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE flag = 1) / count(*) END
FROM v WHERE h >= 23 OR h <= 6
UNION ALL
SELECT 'trades_all', count(*), CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE flag = 1) / count(*) END FROM t
UNION ALL
SELECT 'trades_offhours', count(*), CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE flag = 1) / count(*) END
FROM t WHERE h >= 23 OR h <= 6
UNION ALL
SELECT 'has_views', count(*), CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE flag = 1) / count(*) END
FROM pv WHERE has_views
UNION ALL
SELECT 'no_views', count(*), CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE flag = 1) / count(*) END
FROM pv WHERE NOT has_views
UNION ALL
SELECT 'zero_debit_sum', count(*), CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE flag = 1) / count(*) END FROM z
