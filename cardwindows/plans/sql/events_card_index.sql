-- The batch card index over events mapped to transactions.
WITH txn AS (
  SELECT lpad(CAST(user_id AS VARCHAR), 16, '0') AS pan, CAST(value AS DECIMAL(18,2)) AS amount, epoch_us(ts) // 1000 AS ms
  FROM events
), idx AS (
  SELECT pan, ms - ms % 259200000 AS ws, sum(amount) AS txn_amount, count(*) AS txn_count
  FROM txn WHERE pan IS NOT NULL AND amount IS NOT NULL AND ms IS NOT NULL GROUP BY 1, 2
)
SELECT pan, (epoch_ms(ws) AT TIME ZONE 'UTC') AS window_start, (epoch_ms(ws + 259200000) AT TIME ZONE 'UTC') AS window_end, txn_amount, txn_count FROM idx
