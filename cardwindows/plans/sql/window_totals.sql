-- Totals per window over all cards.
WITH valid AS (SELECT *, epoch_us(txn_ts) // 1000 AS ms FROM card_txns WHERE pan IS NOT NULL AND amount IS NOT NULL AND txn_ts IS NOT NULL)
SELECT (epoch_ms(ms - ms % 259200000) AT TIME ZONE 'UTC') AS window_start, (epoch_ms(ms - ms % 259200000 + 259200000) AT TIME ZONE 'UTC') AS window_end,
       count(DISTINCT pan) AS cards, sum(amount) AS txn_amount, count(*) AS txn_count
FROM valid GROUP BY ms - ms % 259200000
