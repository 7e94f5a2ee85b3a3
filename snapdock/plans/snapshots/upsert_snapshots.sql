-- Every posting key ever seen, with its last values and the snapshot in which it went missing.
WITH calendar AS (
    SELECT snapshot_id, taken_at,
           lag(snapshot_id) OVER (ORDER BY snapshot_id) AS previous_id,
           lead(snapshot_id) OVER (ORDER BY snapshot_id) AS next_id
    FROM snapshot_log WHERE complete
),
postings AS (
    SELECT p.* FROM posting_snapshots p JOIN calendar USING (snapshot_id)
    WHERE document_id IS NOT NULL AND line_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, document_id, line_no ORDER BY row_id DESC) = 1
)
SELECT document_id, line_no, account_id, posted_on, amount, currency, stage, memo,
       min(snapshot_id) OVER per_key AS first_snapshot_id, snapshot_id AS last_snapshot_id, next_id AS deleted_in
FROM postings JOIN calendar USING (snapshot_id)
WINDOW per_key AS (PARTITION BY document_id, line_no)
QUALIFY snapshot_id = max(snapshot_id) OVER per_key
