-- Per id of the training trade log: its row count and the label from the profile table.
WITH c AS (SELECT id, count(*) AS txn_count FROM train_trades GROUP BY id),
     l AS (SELECT DISTINCT id, flag FROM train_profiles)
SELECT c.id, c.txn_count, l.flag FROM c LEFT JOIN l USING (id)
