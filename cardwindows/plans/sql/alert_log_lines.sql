-- Alert lines (prefix test) of every record of windows the stream closes.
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
), emitted AS (
  SELECT pan, ws, sum(amount) AS txn_amount, count(*) AS txn_count, arg_min(ingest_seq, ingest_seq) AS first_seq
  FROM classified WHERE NOT late AND closed GROUP BY 1, 2
)
SELECT pan, (epoch_ms(ws) AT TIME ZONE 'UTC') AS window_start, 'amount' AS measure,
       'testPanResult{pan=''' || pan || ''', last24HourTxnAmount=' || CAST(txn_amount AS VARCHAR) || ', last24HourTxnCount=null}' AS line
FROM emitted
UNION ALL
SELECT pan, (epoch_ms(ws) AT TIME ZONE 'UTC'), 'count',
       'testPanResult{pan=''' || pan || ''', last24HourTxnAmount=null, last24HourTxnCount=' || CAST(txn_count AS VARCHAR) || '}'
FROM emitted
