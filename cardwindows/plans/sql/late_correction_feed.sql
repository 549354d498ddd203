-- For each load, card and window with late rows: their number, and the totals of all rows up to that load.
WITH valid AS (
  SELECT *, epoch_us(txn_ts) // 1000 AS ms FROM card_txns WHERE pan IS NOT NULL AND amount IS NOT NULL AND txn_ts IS NOT NULL
), loads AS (
  SELECT load_id, max(ms) AS load_max FROM valid GROUP BY 1
), marks AS (
  SELECT load_id,
         max(load_max) OVER (ORDER BY load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm,
         (SELECT max(ms) FROM valid) AS m
  FROM loads
), classified AS (
  SELECT v.*, v.ms - v.ms % 259200000 AS ws, v.ms - v.ms % 259200000 + 259200000 AS we, marks.wm, marks.m,
         coalesce(v.ms - v.ms % 259200000 + 259200000 + 200 <= marks.wm, false) AS late,
         v.ms - v.ms % 259200000 + 259200000 + 200 <= marks.m AS closed
  FROM valid v JOIN marks USING (load_id)
), corrected AS (
  SELECT load_id, pan, ws, we, count(*) AS late_rows FROM classified WHERE late GROUP BY ALL
)
SELECT k.load_id, k.pan, (epoch_ms(k.ws) AT TIME ZONE 'UTC') AS window_start, (epoch_ms(k.we) AT TIME ZONE 'UTC') AS window_end,
       k.late_rows, sum(c.amount) AS txn_amount, count(*) AS txn_count
FROM corrected k JOIN classified c ON c.pan = k.pan AND c.ws = k.ws AND c.load_id <= k.load_id
GROUP BY ALL
