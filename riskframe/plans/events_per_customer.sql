-- Rows per customer, per cohort and log, ids without a profile included.
SELECT 'train' AS cohort, 'views' AS log, id, count(*) AS rows FROM train_views GROUP BY id
UNION ALL
SELECT 'score', 'views', id, count(*) FROM score_views GROUP BY id
UNION ALL
SELECT 'train', 'trades', id, count(*) FROM train_trades GROUP BY id
UNION ALL
SELECT 'score', 'trades', id, count(*) FROM score_trades GROUP BY id
