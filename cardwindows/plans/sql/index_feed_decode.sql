-- Index records read back; window end = record time + 1 ms.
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
)
SELECT partition, "offset", pan, measure, txn_amount, txn_count, window_start, window_end FROM recs
