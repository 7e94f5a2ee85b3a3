-- The keyed postings of the newest complete snapshot, read from that snapshot itself.
SELECT document_id, line_no, account_id, posted_on, amount, currency, stage, memo
FROM posting_snapshots
WHERE snapshot_id = (SELECT max(snapshot_id) FROM snapshot_log WHERE complete)
  AND document_id IS NOT NULL AND line_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY document_id, line_no ORDER BY row_id DESC) = 1
