-- Both cohorts' page views with the time moved out of the blank-header column and parsed.
SELECT cohort, id, page_no,
       CASE WHEN regexp_full_match(tm, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(tm, '%Y-%m-%d %H:%M:%S') END AS view_ts
FROM (
  SELECT 'train' AS cohort, id, page_no, unnamed_3 AS tm FROM train_views
  UNION ALL
  SELECT 'score', id, page_no, unnamed_2 FROM score_views
) raw
