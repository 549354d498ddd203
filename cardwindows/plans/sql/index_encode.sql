-- JSON wire text of the feed; the absent measure is an explicit null.
WITH valid AS (
  SELECT *, epoch_us(txn_ts) // 1000 AS ms
  FROM card_txns
  WHERE pan IS NOT NULL AND amount IS NOT NULL AND txn_ts IS NOT NULL
), idx AS (
  SELECT pan, ms - ms % 259200000 AS ws, sum(amount) AS txn_amount, count(*) AS txn_count
  FROM valid GROUP BY 1, 2
), feed AS (
  SELECT pan, ws, 'amount' AS measure, CAST(txn_amount AS VARCHAR) AS a, 'null' AS c FROM idx
  UNION ALL
  SELECT pan, ws, 'count', 'null', CAST(txn_count AS VARCHAR) FROM idx
)
SELECT pan, (epoch_ms(ws) AT TIME ZONE 'UTC') AS window_start, measure,
       '{"pan":' || to_json(pan) || ',"last24HourTxnAmount":' || a || ',"last24HourTxnCount":' || c || '}' AS value
FROM feed
