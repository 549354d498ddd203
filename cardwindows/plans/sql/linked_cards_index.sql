-- 3-day totals over all cards that share accounts, directly or over other cards.
WITH RECURSIVE valid AS (
  SELECT *, epoch_us(txn_ts) // 1000 AS ms FROM card_txns WHERE pan IS NOT NULL AND amount IS NOT NULL AND txn_ts IS NOT NULL
), held AS (
  SELECT DISTINCT pan, account_id FROM valid WHERE account_id <> 0
), links AS (
  SELECT DISTINCT a.pan, b.pan AS other FROM held a JOIN held b USING (account_id) WHERE a.pan <> b.pan
), reached AS (
  SELECT DISTINCT pan, pan AS other FROM valid
  UNION
  SELECT r.pan, l.other FROM reached r JOIN links l ON r.other = l.pan
), cards AS (
  SELECT pan, min(other) AS group_pan, count(*) AS cards FROM reached GROUP BY 1
)
SELECT group_pan, (epoch_ms(ms - ms % 259200000) AT TIME ZONE 'UTC') AS window_start,
       (epoch_ms(ms - ms % 259200000 + 259200000) AT TIME ZONE 'UTC') AS window_end,
       any_value(cards) AS cards, sum(amount) AS txn_amount, count(*) AS txn_count
FROM valid JOIN cards USING (pan)
GROUP BY group_pan, ms - ms % 259200000
