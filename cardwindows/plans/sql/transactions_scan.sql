-- The landed table, every row and value as stored.
SELECT ingest_seq, load_id, txn_no, channel, pan, account_id, amount, txn_ts FROM card_txns
