-- Keyless indexes-topic records, record time = window end - 1 ms, bounds as headers.
WITH valid AS (
  SELECT *, epoch_us(txn_ts) // 1000 AS ms
  FROM card_txns
  WHERE pan IS NOT NULL AND amount IS NOT NULL AND txn_ts IS NOT NULL
), idx AS (
  SELECT pan, ms - ms % 259200000 AS ws, sum(amount) AS txn_amount, count(*) AS txn_count
  FROM valid GROUP BY 1, 2
), feed AS (
  SELECT pan, ws, CAST(txn_amount AS VARCHAR) AS a, 'null' AS c FROM idx
  UNION ALL
  SELECT pan, ws, 'null', CAST(txn_count AS VARCHAR) FROM idx
)
SELECT CAST(NULL AS VARCHAR) AS key,
       '{"pan":' || to_json(pan) || ',"last24HourTxnAmount":' || a || ',"last24HourTxnCount":' || c || '}' AS value,
       'indexes' AS topic, (epoch_ms(ws + 259200000 - 1) AT TIME ZONE 'UTC') AS timestamp, ws AS window_start_ms, ws + 259200000 AS window_end_ms
FROM feed
