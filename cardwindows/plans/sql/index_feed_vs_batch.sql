-- Published windows missing, extra or different against a batch index.
WITH decoded AS (
  SELECT partition, "offset",
         CAST(json_extract_string(decode(value), '$.pan') AS VARCHAR) AS pan,
         CAST(json_extract(decode(value), '$.last24HourTxnAmount') AS VARCHAR) AS a_text,
         CAST(json_extract(decode(value), '$.last24HourTxnCount') AS VARCHAR) AS c_text,
         epoch_us("timestamp") // 1000 + 1 AS end_ms
  FROM index_messages
), typed AS (
  SELECT partition, "offset", pan,
         CASE WHEN a_text IS NOT NULL AND a_text <> 'null' THEN CAST(a_text AS DECIMAL(28,2)) END AS txn_amount,
         CASE WHEN c_text IS NOT NULL AND c_text <> 'null' THEN CAST(c_text AS BIGINT) END AS txn_count,
         end_ms
  FROM decoded
), recs AS (
  SELECT *, CASE WHEN txn_amount IS NOT NULL THEN 'amount' WHEN txn_count IS NOT NULL THEN 'count' END AS measure,
         (epoch_ms(end_ms - 259200000) AT TIME ZONE 'UTC') AS window_start, (epoch_ms(end_ms) AT TIME ZONE 'UTC') AS window_end
  FROM typed
), dedupe AS (
  SELECT pan, window_start, measure, count(*) AS deliveries,
         (count(DISTINCT txn_amount) > 1 OR count(DISTINCT txn_count) > 1
          OR (count(txn_amount) > 0 AND count(txn_amount) < count(*))
          OR (count(txn_count) > 0 AND count(txn_count) < count(*))) AS conflict,
         max(txn_amount) AS a, max(txn_count) AS c
  FROM recs GROUP BY 1, 2, 3
), wide AS (
  SELECT pan, window_start,
         max(CASE WHEN measure = 'amount' AND NOT conflict THEN a END) AS txn_amount,
         max(CASE WHEN measure = 'count' AND NOT conflict THEN c END) AS txn_count
  FROM dedupe GROUP BY 1, 2
), valid AS (
  SELECT *, epoch_us(txn_ts) // 1000 AS ms
  FROM card_txns
  WHERE pan IS NOT NULL AND amount IS NOT NULL AND txn_ts IS NOT NULL
), idx AS (
  SELECT pan, ms - ms % 259200000 AS ws, sum(amount) AS txn_amount, count(*) AS txn_count
  FROM valid GROUP BY 1, 2
), b AS (SELECT pan, (epoch_ms(ws) AT TIME ZONE 'UTC') AS window_start, txn_amount, txn_count FROM idx),
j AS (
  SELECT coalesce(f.pan, b.pan) AS pan, coalesce(f.window_start, b.window_start) AS window_start,
         CASE WHEN f.pan IS NULL AND f.window_start IS NULL THEN 'missing'
              WHEN b.pan IS NULL THEN 'extra'
              WHEN f.txn_amount IS NULL OR f.txn_count IS NULL OR f.txn_amount <> b.txn_amount OR f.txn_count <> b.txn_count THEN 'different'
         END AS status,
         f.txn_amount AS feed_amount, f.txn_count AS feed_count, b.txn_amount AS batch_amount, b.txn_count AS batch_count
  FROM wide f FULL OUTER JOIN b ON f.pan = b.pan AND f.window_start = b.window_start
)
SELECT * FROM j WHERE status IS NOT NULL
