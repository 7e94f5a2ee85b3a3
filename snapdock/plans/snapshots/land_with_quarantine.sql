-- The fate of each current account row.
SELECT row_id, account_id,
       CASE WHEN account_id IS NULL THEN 'null_key'
            WHEN row_id < max(row_id) OVER (PARTITION BY account_id) THEN 'superseded'
            WHEN name IS NULL OR created_at IS NULL OR active IS NULL THEN 'null_required'
            ELSE 'landed' END AS disposition,
       list_select(['account_id', 'name', 'created_at', 'active'],
                   list_where([1, 2, 3, 4], [account_id IS NULL, name IS NULL, created_at IS NULL, active IS NULL])
       ) AS null_columns
FROM account_snapshots
WHERE snapshot_id = (SELECT max(snapshot_id) FROM snapshot_log WHERE complete)
