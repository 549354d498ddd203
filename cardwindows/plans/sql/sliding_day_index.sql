-- Per card, totals over 24-hour windows starting on every whole hour.
WITH valid AS (SELECT *, epoch_us(txn_ts) // 1000 AS ms FROM card_txns WHERE pan IS NOT NULL AND amount IS NOT NULL AND txn_ts IS NOT NULL),
starts AS (
  SELECT v.pan, v.amount, (v.ms - v.ms % 3600000) - k * 3600000 AS s
  FROM valid v, range(0, 24) AS r(k)
)
SELECT pan, (epoch_ms(s) AT TIME ZONE 'UTC') AS window_start, (epoch_ms(s + 86400000) AT TIME ZONE 'UTC') AS window_end, sum(amount) AS txn_amount, count(*) AS txn_count
FROM starts GROUP BY pan, s
