-- Amount and count records of every card window, as one unordered feed.
WITH valid AS (
  SELECT *, epoch_us(txn_ts) // 1000 AS ms
  FROM card_txns
  WHERE pan IS NOT NULL AND amount IS NOT NULL AND txn_ts IS NOT NULL
), idx AS (
  SELECT pan, ms - ms % 259200000 AS ws, sum(amount) AS txn_amount, count(*) AS txn_count
  FROM valid GROUP BY 1, 2
)
SELECT pan, (epoch_ms(ws) AT TIME ZONE 'UTC') AS window_start, (epoch_ms(ws + 259200000) AT TIME ZONE 'UTC') AS window_end, 'amount' AS measure, txn_amount, CAST(NULL AS BIGINT) AS txn_count FROM idx
UNION ALL
SELECT pan, (epoch_ms(ws) AT TIME ZONE 'UTC'), (epoch_ms(ws + 259200000) AT TIME ZONE 'UTC'), 'count', CAST(NULL AS DECIMAL(28,2)), txn_count FROM idx
