-- The latest version of each card window in the snapshot, with its number of versions.
WITH latest AS (
  SELECT pan, window_start, window_end, txn_amount, txn_count, computed_at, versions FROM (
    SELECT *, row_number() OVER (PARTITION BY pan, window_start ORDER BY computed_at DESC) AS rn,
           count(DISTINCT computed_at) OVER (PARTITION BY pan, window_start) AS versions
    FROM index_snapshot
  ) WHERE rn = 1
)
SELECT * FROM latest
