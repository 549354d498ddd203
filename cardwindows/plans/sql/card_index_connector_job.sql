-- Amount and count records of every card window, closed or open at the end, without the rows that came late.
WITH valid AS (
  SELECT *, epoch_us(txn_ts) // 1000 AS ms FROM card_txns WHERE pan IS NOT NULL AND amount IS NOT NULL AND txn_ts IS NOT NULL
), loads AS (
  SELECT load_id, max(ms) AS load_max FROM valid GROUP BY 1
), marks AS (
  SELECT load_id, max(load_max) OVER (ORDER BY load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM loads
), totals AS (
  SELECT pan, ms - ms % 259200000 AS ws, sum(amount) AS txn_amount, count(*) AS txn_count
  FROM valid JOIN marks USING (load_id)
  WHERE NOT coalesce(ms - ms % 259200000 + 259200000 + 200 <= wm, false)
  GROUP BY 1, 2
), records AS (
  SELECT pan, ws, txn_amount, CAST(NULL AS BIGINT) AS txn_count FROM totals
  UNION ALL
  SELECT pan, ws, NULL, txn_count FROM totals
)
SELECT pan, (epoch_ms(ws) AT TIME ZONE 'UTC') AS window_start, (epoch_ms(ws + 259200000) AT TIME ZONE 'UTC') AS window_end, txn_amount, txn_count FROM records
