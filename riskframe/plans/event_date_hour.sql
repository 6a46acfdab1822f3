-- Per training transaction: characters 1-10 as a date and 12-13 as an hour.
SELECT id, trx_tm,
       CASE WHEN regexp_full_match(substr(trx_tm, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(substr(trx_tm, 1, 10), '%Y-%m-%d') AS DATE) END AS event_date,
       CASE WHEN regexp_full_match(substr(trx_tm, 12, 2), '[0-9]{2}') AND CAST(substr(trx_tm, 12, 2) AS INTEGER) <= 23
            THEN CAST(substr(trx_tm, 12, 2) AS INTEGER) END AS event_hour
FROM train_trades
