-- Time-ordered IDs: event ms since 2022-11-01 << 22 | account % 1024 << 12 | rank.
WITH t AS (
  SELECT ingest_seq, txn_ts, account_id,
         CASE WHEN txn_ts IS NOT NULL AND account_id IS NOT NULL THEN epoch_us(txn_ts) // 1000 - 1667260800000 END AS ms,
         CASE WHEN txn_ts IS NOT NULL AND account_id IS NOT NULL THEN ((account_id % 1024) + 1024) % 1024 END AS worker
  FROM card_txns
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ms, worker ORDER BY ingest_seq) - 1 AS seq FROM t WHERE ms IS NOT NULL
)
SELECT t.ingest_seq, ranked.ms * 4194304 + ranked.worker * 4096 + ranked.seq AS txn_id
FROM t LEFT JOIN ranked USING (ingest_seq)
