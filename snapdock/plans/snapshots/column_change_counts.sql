-- How often each account column was filled, cleared or changed from one complete snapshot to the next.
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
cells AS (
    SELECT c.snapshot_id, cell.*
    FROM calendar c JOIN accounts a ON a.snapshot_id = c.snapshot_id
    JOIN accounts b ON b.snapshot_id = c.previous_id AND b.account_id = a.account_id,
    LATERAL (VALUES
        ('name', a.name IS NULL, b.name IS NULL, a.name <> b.name),
        ('segment', a.segment IS NULL, b.segment IS NULL, a.segment <> b.segment),
        ('parent_id', a.parent_id IS NULL, b.parent_id IS NULL, a.parent_id <> b.parent_id),
        ('balance', a.balance IS NULL, b.balance IS NULL, a.balance <> b.balance),
        ('created_at', a.created_at IS NULL, b.created_at IS NULL, a.created_at <> b.created_at),
        ('active', a.active IS NULL, b.active IS NULL, a.active <> b.active),
        ('location', a.location IS NULL, b.location IS NULL, a.location <> b.location),
        ('notes', a.notes IS NULL, b.notes IS NULL, a.notes <> b.notes)
    ) cell(column_name, is_null, was_null, differs)
),
wanted AS (
    SELECT snapshot_id,
           unnest(['name', 'segment', 'parent_id', 'balance', 'created_at', 'active', 'location', 'notes'])
               AS column_name
    FROM calendar WHERE previous_id IS NOT NULL
)
SELECT snapshot_id, column_name, count(is_null) AS n_compared,
       count(*) FILTER (was_null AND NOT is_null) AS n_filled,
       count(*) FILTER (is_null AND NOT was_null) AS n_cleared,
       count(*) FILTER (differs) AS n_changed
FROM wanted LEFT JOIN cells USING (snapshot_id, column_name)
GROUP BY ALL
