-- The inserts, updates and deletes that lead from nothing through every complete snapshot of the accounts.
WITH calendar AS (
    SELECT snapshot_id, taken_at,
           lag(snapshot_id) OVER (ORDER BY snapshot_id) AS previous_id,
           lead(snapshot_id) OVER (ORDER BY snapshot_id) AS next_id
    FROM snapshot_log WHERE complete
),
accounts AS (
    SELECT a.* FROM account_snapshots a JOIN calendar USING (snapshot_id)
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, account_id ORDER BY row_id DESC) = 1
),
earlier AS (
    SELECT a.* REPLACE (next_id AS snapshot_id) FROM accounts a JOIN calendar USING (snapshot_id)
    WHERE next_id IS NOT NULL
)
SELECT snapshot_id, account_id,
       CASE WHEN b.row_id IS NULL THEN 'insert' WHEN a.row_id IS NULL THEN 'delete' ELSE 'update' END AS change,
       a.name, a.segment, a.parent_id, a.balance, a.created_at, a.active, a.location, a.notes
FROM accounts a FULL JOIN earlier b USING (snapshot_id, account_id)
WHERE a.row_id IS NULL OR b.row_id IS NULL
   OR a.name IS DISTINCT FROM b.name
   OR a.segment IS DISTINCT FROM b.segment
   OR a.parent_id IS DISTINCT FROM b.parent_id
   OR a.balance IS DISTINCT FROM b.balance
   OR a.created_at IS DISTINCT FROM b.created_at
   OR a.active IS DISTINCT FROM b.active
   OR a.location IS DISTINCT FROM b.location
   OR a.notes IS DISTINCT FROM b.notes
