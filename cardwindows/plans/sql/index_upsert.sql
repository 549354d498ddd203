-- The reduced snapshot with a fresh batch index upserted by card and window.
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
SELECT coalesce(b.pan, l.pan) AS pan, coalesce(b.window_start, l.window_start) AS window_start,
       coalesce(b.window_start, l.window_start) + INTERVAL 3 DAY AS window_end,
       CASE WHEN b.pan IS NOT NULL THEN b.txn_amount ELSE l.txn_amount END AS txn_amount,
       CASE WHEN b.pan IS NOT NULL THEN b.txn_count ELSE l.txn_count END AS txn_count,
       b.pan IS NOT NULL AS from_batch, b.pan IS NOT NULL AND l.pan IS NULL AS is_new
FROM latest l FULL OUTER JOIN b ON l.pan = b.pan AND l.window_start = b.window_start
