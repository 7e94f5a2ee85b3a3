-- The inserts, updates and deletes between consecutive complete snapshots of the postings.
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
),
later AS (SELECT p.* FROM postings p JOIN calendar USING (snapshot_id) WHERE previous_id IS NOT NULL),
earlier AS (
    SELECT p.* REPLACE (next_id AS snapshot_id) FROM postings p JOIN calendar USING (snapshot_id)
    WHERE next_id IS NOT NULL
)
SELECT snapshot_id, document_id, line_no, CASE WHEN b.row_id IS NULL THEN 'insert' ELSE 'update' END AS change,
       a.account_id, a.posted_on, a.amount, a.currency, a.stage, a.memo, b.amount AS old_amount
FROM later a LEFT JOIN earlier b USING (snapshot_id, document_id, line_no)
WHERE b.row_id IS NULL
   OR a.account_id IS DISTINCT FROM b.account_id
   OR a.posted_on IS DISTINCT FROM b.posted_on
   OR a.amount IS DISTINCT FROM b.amount
   OR a.currency IS DISTINCT FROM b.currency
   OR a.stage IS DISTINCT FROM b.stage
   OR a.memo IS DISTINCT FROM b.memo
UNION ALL
SELECT snapshot_id, document_id, line_no, 'delete', account_id, posted_on, amount, currency, stage, memo, amount
FROM earlier ANTI JOIN later USING (snapshot_id, document_id, line_no)
