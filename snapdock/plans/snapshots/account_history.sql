-- Each run of consecutive complete snapshots in which an account stays the same.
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
marked AS (
    SELECT a.*, c.taken_at, c.next_id,
           b.row_id IS NULL
           OR a.name IS DISTINCT FROM b.name
           OR a.segment IS DISTINCT FROM b.segment
           OR a.parent_id IS DISTINCT FROM b.parent_id
           OR a.balance IS DISTINCT FROM b.balance
           OR a.created_at IS DISTINCT FROM b.created_at
           OR a.active IS DISTINCT FROM b.active
           OR a.location IS DISTINCT FROM b.location
           OR a.notes IS DISTINCT FROM b.notes AS starts
    FROM accounts a JOIN calendar c USING (snapshot_id)
    LEFT JOIN accounts b ON b.account_id = a.account_id AND b.snapshot_id = c.previous_id
),
numbered AS (
    SELECT *,
           CAST(sum(CAST(starts AS INTEGER)) OVER (PARTITION BY account_id ORDER BY snapshot_id) AS INTEGER) AS version
    FROM marked
)
SELECT account_id, version, first(n.taken_at) OVER in_version AS valid_from, following.taken_at AS valid_to,
       name, segment, parent_id, balance, created_at, active, location, notes
FROM numbered n LEFT JOIN calendar following ON following.snapshot_id = n.next_id
WINDOW in_version AS (PARTITION BY account_id, version ORDER BY n.snapshot_id)
QUALIFY lead(n.snapshot_id) OVER in_version IS NULL
