-- Days from the cohort log's first date to each customer's first transaction date.
WITH t AS (
  SELECT cohort, id,
         CAST(CASE WHEN regexp_full_match(trx_tm, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(trx_tm, '%Y-%m-%d %H:%M:%S') END AS DATE) AS d
  FROM (
    SELECT 'train' AS cohort, id, trx_tm FROM train_trades
    UNION ALL
    SELECT 'score', id, trx_tm FROM score_trades
  ) raw
), per AS (
  SELECT cohort, id, min(d) AS first_date FROM t GROUP BY cohort, id
), anchors AS (
  SELECT cohort, min(d) AS anchor FROM t GROUP BY cohort
)
SELECT per.cohort, per.id, per.first_date,
       CAST(date_diff('day', anchors.anchor, per.first_date) AS INTEGER) AS onset_days
FROM per JOIN anchors USING (cohort)
