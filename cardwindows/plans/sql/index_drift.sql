-- Card windows in both the snapshot and a fresh index whose values differ.
WITH latest AS (
  SELECT pan, window_start, window_end, txn_amount, txn_count, computed_at, versions FROM (
    SELECT *, row_number() OVER (PARTITION BY pan, window_start ORDER BY computed_at DESC) AS rn,
           count(DISTINCT computed_at) OVER (PARTITION BY pan, window_start) AS versions
    FROM index_snapshot
  ) WHERE rn = 1
), valid AS (
  SELECT *, epoch_us(txn_ts) // 1000 AS ms
  FROM card_txns
  WHERE pan IS NOT NULL AND amount IS NOT NULL AND txn_ts IS NOT NULL
), idx AS (
  SELECT pan, ms - ms % 259200000 AS ws, sum(amount) AS txn_amount, count(*) AS txn_count
  FROM valid GROUP BY 1, 2
), b AS (SELECT pan, (epoch_ms(ws) AT TIME ZONE 'UTC') AS window_start, txn_amount, txn_count FROM idx)
SELECT l.pan, l.window_start, l.txn_amount AS snapshot_amount, l.txn_count AS snapshot_count,
       b.txn_amount AS batch_amount, b.txn_count AS batch_count
FROM latest l JOIN b ON l.pan = b.pan AND l.window_start = b.window_start
WHERE l.txn_amount <> b.txn_amount OR l.txn_count <> b.txn_count
