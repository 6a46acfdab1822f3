-- Each timed view row with its date and its cohort log's first and last event dates.
WITH v AS (
  SELECT cohort, id, page_no,
         CAST(CASE WHEN regexp_full_match(tm, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(tm, '%Y-%m-%d %H:%M:%S') END AS DATE) AS event_date
  FROM (
    SELECT 'train' AS cohort, id, page_no, unnamed_3 AS tm FROM train_views
    UNION ALL
    SELECT 'score', id, page_no, unnamed_2 FROM score_views
  ) raw
), timed AS (SELECT * FROM v WHERE event_date IS NOT NULL),
anchors AS (SELECT cohort, min(event_date) AS first_date, max(event_date) AS last_date FROM timed GROUP BY cohort)
SELECT timed.cohort, timed.id, timed.page_no, timed.event_date, anchors.first_date, anchors.last_date
FROM timed JOIN anchors USING (cohort)
