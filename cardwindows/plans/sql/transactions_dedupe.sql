-- Rows with a number and equal values are copies of the first one; a number with several values is in conflict.
WITH numbered AS (
  SELECT t.*,
         row_number() OVER same AS place,
         count(*) OVER (PARTITION BY txn_no, channel, pan, account_id, amount, txn_ts) AS copies
  FROM card_txns t WHERE txn_no IS NOT NULL
  WINDOW same AS (PARTITION BY txn_no, channel, pan, account_id, amount, txn_ts ORDER BY ingest_seq)
), firsts AS (
  SELECT * EXCLUDE (place) FROM numbered WHERE place = 1
)
SELECT *, count(*) OVER (PARTITION BY txn_no) > 1 AS conflict FROM firsts
UNION ALL
SELECT *, 1 AS copies, false AS conflict FROM card_txns WHERE txn_no IS NULL
