-- Off-hours page views (hour >= 23 or <= 6) per customer and their share of all views.
WITH v AS (
  SELECT cohort, id,
         hour(CASE WHEN regexp_full_match(tm, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(tm, '%Y-%m-%d %H:%M:%S') END) AS h
  FROM (
    SELECT 'train' AS cohort, id, unnamed_3 AS tm FROM train_views
    UNION ALL
    SELECT 'score', id, unnamed_2 FROM score_views
  ) raw
)
SELECT cohort, id, count(*) AS views,
       count(*) FILTER (WHERE h >= 23 OR h <= 6) AS offhours_count,
       count(*) FILTER (WHERE h >= 23 OR h <= 6) / count(*) AS offhours_rate
FROM v
GROUP BY cohort, id
