-- The greatest window, then its last version, among the card's snapshot rows written up to the transaction.
WITH ranked AS (
  SELECT t.ingest_seq, s.window_start, s.txn_amount, s.txn_count, s.computed_at,
         row_number() OVER (PARTITION BY t.ingest_seq ORDER BY s.window_start DESC NULLS LAST, s.computed_at DESC) AS place
  FROM card_txns t LEFT JOIN index_snapshot s ON s.pan = t.pan AND s.computed_at <= t.txn_ts
)
SELECT * EXCLUDE (place) FROM ranked WHERE place = 1
