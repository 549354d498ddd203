-- Each row's epoch ms and 3-day window bounds.
WITH t AS (SELECT ingest_seq, epoch_us(txn_ts) // 1000 AS ms FROM card_txns WHERE txn_ts IS NOT NULL)
SELECT ingest_seq, ms AS txn_ms, (epoch_ms(ms - ms % 259200000) AT TIME ZONE 'UTC') AS window_start, (epoch_ms(ms - ms % 259200000 + 259200000) AT TIME ZONE 'UTC') AS window_end FROM t
