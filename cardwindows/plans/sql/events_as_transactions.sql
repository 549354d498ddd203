-- The events table mapped onto transactions.
SELECT event_id AS seq, CAST(event_id AS VARCHAR) AS txn_no, CAST(event_id % 3 + 1 AS TINYINT) AS channel,
       lpad(CAST(user_id AS VARCHAR), 16, '0') AS pan, user_id AS account_id, CAST(value AS DECIMAL(18,2)) AS amount,
       (epoch_ms(epoch_us(ts) // 1000) AT TIME ZONE 'UTC') AS txn_ts
FROM events
