-- Each card window with the totals of all its rows, the load of its last publication and the number of publications.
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
), closing AS (
  SELECT we, min(load_id) AS load_id FROM (SELECT DISTINCT we FROM placed) JOIN marks ON seen >= we + 200 GROUP BY 1
), published AS (
  SELECT p.pan, p.ws, c.load_id AS version FROM placed p JOIN closing c USING (we) WHERE p.load_id <= c.load_id
  UNION SELECT pan, ws, load_id FROM placed WHERE we + 200 <= wm
)
SELECT p.pan, (epoch_ms(p.ws) AT TIME ZONE 'UTC') AS window_start, (epoch_ms(p.we) AT TIME ZONE 'UTC') AS window_end,
       sum(p.amount) AS txn_amount, count(*) AS txn_count, any_value(v.version) AS version, any_value(v.versions) AS versions
FROM placed p JOIN (SELECT pan, ws, max(version) AS version, count(*) AS versions FROM published GROUP BY ALL) v ON v.pan = p.pan AND v.ws = p.ws
GROUP BY p.pan, p.ws, p.we
