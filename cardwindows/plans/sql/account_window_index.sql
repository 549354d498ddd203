-- The 3-day index keyed by account.
WITH valid AS (
  SELECT *, epoch_us(txn_ts) // 1000 AS ms FROM card_txns
  WHERE account_id IS NOT NULL AND amount IS NOT NULL AND txn_ts IS NOT NULL
), idx AS (
  SELECT account_id, ms - ms % 259200000 AS ws, sum(amount) AS txn_amount, count(*) AS txn_count FROM valid GROUP BY 1, 2
)
SELECT account_id, (epoch_ms(ws) AT TIME ZONE 'UTC') AS window_start, (epoch_ms(ws + 259200000) AT TIME ZONE 'UTC') AS window_end, txn_amount, txn_count FROM idx
