-- Per distinct profile: the six page-view features (null without views) and views_missing.
WITH t AS (
  SELECT cohort, id, page_no,
         CASE WHEN regexp_full_match(tm, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(tm, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM (
    SELECT 'train' AS cohort, id, page_no, unnamed_3 AS tm FROM train_views
    UNION ALL
    SELECT 'score', id, page_no, unnamed_2 FROM score_views
  ) raw
), per AS (
  SELECT cohort, id, count(*) AS view_count,
         min(CAST(ts AS DATE)) AS first_date, max(CAST(ts AS DATE)) AS last_date,
         count(*) FILTER (WHERE hour(ts) >= 23 OR hour(ts) <= 6) AS view_offhours_count
  FROM t GROUP BY cohort, id
), pages AS (
  SELECT cohort, id, page_no,
         row_number() OVER (PARTITION BY cohort, id ORDER BY count(*) DESC, page_no) AS rn
  FROM t WHERE page_no IS NOT NULL GROUP BY cohort, id, page_no
), anchors AS (
  SELECT cohort, min(CAST(ts AS DATE)) AS a_first, max(CAST(ts AS DATE)) AS a_last FROM t GROUP BY cohort
), vf AS (
  SELECT per.cohort, per.id, per.view_count, pages.page_no AS top_page,
         CAST(date_diff('day', per.last_date, anchors.a_last) AS INTEGER) AS view_recency_days,
         CAST(date_diff('day', anchors.a_first, per.first_date) AS INTEGER) AS view_onset_days,
         per.view_offhours_count,
         per.view_offhours_count / per.view_count AS view_offhours_rate
  FROM per
  JOIN anchors USING (cohort)
  LEFT JOIN pages ON pages.cohort = per.cohort AND pages.id = per.id AND pages.rn = 1
), p AS (
  SELECT DISTINCT 'train' AS cohort, id FROM train_profiles
  UNION ALL
  SELECT DISTINCT 'score', id FROM score_profiles
)
SELECT p.cohort, p.id, vf.view_count, vf.top_page, vf.view_recency_days, vf.view_onset_days,
       vf.view_offhours_count, vf.view_offhours_rate, vf.id IS NULL AS views_missing
FROM p LEFT JOIN vf ON vf.cohort = p.cohort AND vf.id = p.id
