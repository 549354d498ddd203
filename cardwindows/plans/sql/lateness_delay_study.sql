-- Rows, amounts and card windows lost at each allowed delay.
WITH valid AS (
  SELECT *, epoch_us(txn_ts) // 1000 AS ms FROM card_txns WHERE pan IS NOT NULL AND amount IS NOT NULL AND txn_ts IS NOT NULL
), loads AS (
  SELECT load_id, max(ms) AS load_max FROM valid GROUP BY 1
), marks AS (
  SELECT load_id,
         max(load_max) OVER (ORDER BY load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm,
         max(load_max) OVER (ORDER BY load_id) AS seen
  FROM loads
), placed AS (
  SELECT v.*, v.ms - v.ms % 259200000 AS ws, v.ms - v.ms % 259200000 + 259200000 AS we, marks.wm
  FROM valid v JOIN marks USING (load_id)
), delays AS (
  SELECT unnest([200, 3600000, 21600000, 86400000, 259200000, 864000000])::BIGINT AS delay_ms
)
SELECT delay_ms, count(pan) AS lost_rows, coalesce(sum(amount), 0) AS lost_amount, count(DISTINCT (pan, ws)) FILTER (WHERE pan IS NOT NULL) AS wrong_windows
FROM delays LEFT JOIN placed ON we + delay_ms <= wm
GROUP BY 1
