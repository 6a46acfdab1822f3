-- Each customer's three most viewed page codes per cohort; ties by code.
WITH c AS (
  SELECT cohort, id, page_no, count(*) AS views
  FROM (
    SELECT 'train' AS cohort, id, page_no FROM train_views
    UNION ALL
    SELECT 'score', id, page_no FROM score_views
  ) v
  WHERE page_no IS NOT NULL
  GROUP BY cohort, id, page_no
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY cohort, id ORDER BY views DESC, page_no) AS INTEGER) AS rank FROM c
)
SELECT cohort, id, rank, page_no, views FROM r WHERE rank <= 3
