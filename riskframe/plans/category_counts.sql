-- Page views per customer and exact page code, per cohort; null codes skipped.
SELECT cohort, id, page_no, count(*) AS views
FROM (
  SELECT 'train' AS cohort, id, page_no FROM train_views
  UNION ALL
  SELECT 'score', id, page_no FROM score_views
) v
WHERE page_no IS NOT NULL
GROUP BY cohort, id, page_no
