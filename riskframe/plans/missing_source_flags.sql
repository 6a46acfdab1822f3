-- Per distinct profile: whether the customer has no page views and whether no transactions.
WITH p AS (
  SELECT DISTINCT 'train' AS cohort, id FROM train_profiles
  UNION ALL
  SELECT DISTINCT 'score', id FROM score_profiles
), v AS (
  SELECT DISTINCT 'train' AS cohort, id FROM train_views
  UNION ALL
  SELECT DISTINCT 'score', id FROM score_views
), t AS (
  SELECT DISTINCT 'train' AS cohort, id FROM train_trades
  UNION ALL
  SELECT DISTINCT 'score', id FROM score_trades
)
SELECT p.cohort, p.id, v.id IS NULL AS views_missing, t.id IS NULL AS txns_missing
FROM p
LEFT JOIN v ON v.cohort = p.cohort AND v.id = p.id
LEFT JOIN t ON t.cohort = p.cohort AND t.id = p.id
