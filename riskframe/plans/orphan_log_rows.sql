-- Per cohort and log: ids with log rows but no profile in that cohort, with their row counts.
WITH c AS (
  SELECT 'train' AS cohort, 'views' AS log, id, count(*) AS row_count FROM train_views GROUP BY id
  UNION ALL
  SELECT 'score', 'views', id, count(*) FROM score_views GROUP BY id
  UNION ALL
  SELECT 'train', 'trades', id, count(*) FROM train_trades GROUP BY id
  UNION ALL
  SELECT 'score', 'trades', id, count(*) FROM score_trades GROUP BY id
), p AS (
  SELECT DISTINCT 'train' AS cohort, id FROM train_profiles
  UNION ALL
  SELECT DISTINCT 'score', id FROM score_profiles
)
SELECT c.cohort, c.log, c.id, c.row_count
FROM c
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.cohort = c.cohort AND p.id = c.id)
