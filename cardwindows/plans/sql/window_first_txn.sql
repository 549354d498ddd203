-- The valid row with the smallest ingest_seq per card window.
WITH valid AS (
  SELECT *, epoch_us(txn_ts) // 1000 AS ms FROM card_txns WHERE pan IS NOT NULL AND amount IS NOT NULL AND txn_ts IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pan, ms - ms % 259200000 ORDER BY ingest_seq) AS rn FROM valid
)
SELECT pan, (epoch_ms(ms - ms % 259200000) AT TIME ZONE 'UTC') AS window_start, ingest_seq AS first_ingest_seq, txn_no, txn_ts, account_id, channel
FROM ranked WHERE rn = 1
