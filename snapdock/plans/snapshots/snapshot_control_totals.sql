-- Rows, keys and totals per logged snapshot and table, and their change since the last complete snapshot.
WITH figures AS (
    SELECT snapshot_id, 'account_snapshots' AS table_name, complete, count(row_id) AS n_rows,
           count(DISTINCT account_id) AS n_keys, CAST(coalesce(sum(balance), 0) AS DECIMAL(38,4)) AS control_total
    FROM snapshot_log LEFT JOIN account_snapshots USING (snapshot_id) GROUP BY snapshot_id, complete
    UNION ALL
    SELECT snapshot_id, 'posting_snapshots', complete, count(row_id),
           count(DISTINCT document_id || '/' || line_no), CAST(coalesce(sum(amount), 0) AS DECIMAL(38,4))
    FROM snapshot_log LEFT JOIN posting_snapshots USING (snapshot_id) GROUP BY snapshot_id, complete
    UNION ALL
    SELECT l.snapshot_id, 'stock_snapshots', complete, count(s.snapshot_id),
           NULL, CAST(coalesce(sum(quantity), 0) AS DECIMAL(38,4))
    FROM snapshot_log l LEFT JOIN stock_snapshots s ON s.snapshot_id = l.snapshot_id GROUP BY l.snapshot_id, complete
)
SELECT f.*, f.n_rows - e.n_rows AS row_change, f.control_total - e.control_total AS total_change
FROM figures f ASOF LEFT JOIN (SELECT * FROM figures WHERE complete) e
    ON e.table_name = f.table_name AND f.snapshot_id > e.snapshot_id
