-- The snapshot plus the index of loads after half the greatest load id.
WITH latest AS (
  SELECT pan, window_start, window_end, txn_amount, txn_count, computed_at, versions FROM (
    SELECT *, row_number() OVER (PARTITION BY pan, window_start ORDER BY computed_at DESC) AS rn,
           count(DISTINCT computed_at) OVER (PARTITION BY pan, window_start) AS versions
    FROM index_snapshot
  ) WHERE rn = 1
), k AS (SELECT max(load_id) // 2 AS k FROM card_txns),
valid AS (SELECT *, epoch_us(txn_ts) // 1000 AS ms FROM card_txns WHERE pan IS NOT NULL AND amount IS NOT NULL AND txn_ts IS NOT NULL AND load_id > (SELECT k FROM k)),
idx AS (SELECT pan, ms - ms % 259200000 AS ws, sum(amount) AS txn_amount, count(*) AS txn_count FROM valid GROUP BY 1, 2),
d AS (SELECT pan, (epoch_ms(ws) AT TIME ZONE 'UTC') AS window_start, txn_amount, txn_count FROM idx)
SELECT coalesce(l.pan, d.pan) AS pan, coalesce(l.window_start, d.window_start) AS window_start,
       coalesce(l.window_start, d.window_start) + INTERVAL 3 DAY AS window_end,
       coalesce(l.txn_amount, 0) + coalesce(d.txn_amount, 0) AS txn_amount,
       coalesce(l.txn_count, 0) + coalesce(d.txn_count, 0) AS txn_count
FROM latest l FULL OUTER JOIN d ON l.pan = d.pan AND l.window_start = d.window_start
