-- Per cohort, one row per id in the view log, the trade log or both, with both row counts.
WITH v AS (
  SELECT 'train' AS cohort, id, count(*) AS view_count FROM train_views GROUP BY id
  UNION ALL
  SELECT 'score', id, count(*) FROM score_views GROUP BY id
), t AS (
  SELECT 'train' AS cohort, id, count(*) AS txn_count FROM train_trades GROUP BY id
  UNION ALL
  SELECT 'score', id, count(*) FROM score_trades GROUP BY id
)
SELECT coalesce(v.cohort, t.cohort) AS cohort, coalesce(v.id, t.id) AS id, v.view_count, t.txn_count
FROM v FULL OUTER JOIN t ON v.cohort = t.cohort AND v.id = t.id
