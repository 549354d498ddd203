-- For each valid row, its card's totals over the 24 hours ending at it, inclusive.
WITH valid AS (SELECT *, epoch_us(txn_ts) // 1000 AS ms FROM card_txns WHERE pan IS NOT NULL AND amount IS NOT NULL AND txn_ts IS NOT NULL)
SELECT ingest_seq, pan, txn_ts,
       sum(amount) OVER w AS last24h_amount, count(*) OVER w AS last24h_count
FROM valid
WINDOW w AS (PARTITION BY pan ORDER BY ms RANGE BETWEEN 86399999 PRECEDING AND CURRENT ROW)
