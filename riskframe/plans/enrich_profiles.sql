-- Every distinct profile with its view and transaction counts, null when absent.
WITH p AS (
  SELECT DISTINCT 'train' AS cohort, id, age, gdr_cd FROM train_profiles
  UNION ALL
  SELECT DISTINCT 'score', id, age, gdr_cd FROM score_profiles
), v AS (
  SELECT 'train' AS cohort, id, count(*) AS view_count FROM train_views GROUP BY id
  UNION ALL
  SELECT 'score', id, count(*) FROM score_views GROUP BY id
), t AS (
  SELECT 'train' AS cohort, id, count(*) AS txn_count FROM train_trades GROUP BY id
  UNION ALL
  SELECT 'score', id, count(*) FROM score_trades GROUP BY id
)
SELECT p.cohort, p.id, p.age, p.gdr_cd, v.view_count, t.txn_count
FROM p
LEFT JOIN v ON v.cohort = p.cohort AND v.id = p.id
LEFT JOIN t ON t.cohort = p.cohort AND t.id = p.id
