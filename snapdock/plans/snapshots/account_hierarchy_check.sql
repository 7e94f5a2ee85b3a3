-- Walk down from the end of every chain. The accounts that are never reached lie on or below a ring.
WITH RECURSIVE calendar AS (SELECT max(snapshot_id) AS snapshot_id FROM snapshot_log WHERE complete),
accounts AS (
    SELECT a.* FROM account_snapshots a JOIN calendar USING (snapshot_id)
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, account_id ORDER BY row_id DESC) = 1
),
reached AS (
    SELECT account_id, CASE WHEN parent_id IS NULL THEN 'rooted' ELSE 'broken' END AS status,
           account_id AS top_id, 0 AS depth
    FROM accounts WHERE parent_id IS NULL OR parent_id NOT IN (SELECT account_id FROM accounts)
    UNION ALL
    SELECT a.account_id, status, top_id, depth + 1 FROM reached r JOIN accounts a ON a.parent_id = r.account_id
)
SELECT account_id, coalesce(status, 'ring') AS status, top_id, depth
FROM accounts LEFT JOIN reached USING (account_id)
